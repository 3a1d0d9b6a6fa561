"""Deterministic assignment of ratings to train, validation and test splits."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank import defaults

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class SplitRule:
    """Assigns rows to splits using a seeded hash of the user-item pair.

    Unlike `randomSplit`, the result is independent of partitioning and of the other rows in
    the dataset, and duplicate ratings of a pair cannot leak across splits.
    """

    weights: tuple[int, int, int] = defaults.SPLIT_WEIGHTS
    seed: int = defaults.SPLIT_SEED

    def __post_init__(self) -> None:
        all_non_negative_ints = all(
            isinstance(weight, int) and weight >= 0 for weight in self.weights
        )
        if (
            len(self.weights) != len(SPLITS)
            or not all_non_negative_ints
            or not any(self.weights)
        ):
            raise ValueError(
                f"expected three non-negative whole weights, not all 0: {self.weights}"
            )

    def bucket(self) -> Column:
        """Return the row's hash bucket in the range [0, sum(weights))."""
        digest = F.md5(F.concat_ws(":", F.lit(self.seed), "user_id", "item_id"))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % sum(
            self.weights
        )

    def name(self) -> Column:
        """Return the name of the row's split."""
        split_by_bucket = [
            split for split, weight in zip(SPLITS, self.weights) for _ in range(weight)
        ]
        return F.lit(split_by_bucket)[self.bucket()]

    def fold(self, n_folds: int) -> Column:
        """Return the row's cross-validation fold in the range [0, n_folds). Each fold spans adjacent buckets."""
        if n_folds < 2 or sum(self.weights) % n_folds:
            raise ValueError(
                f"{sum(self.weights)} buckets cannot be divided into {n_folds} equal folds"
            )
        return F.floor(self.bucket() / (sum(self.weights) // n_folds)).cast("int")


DEFAULT_SPLIT_RULE = SplitRule()


def in_split(name: str) -> Column:
    """Return a predicate matching rows whose `split` column equals `name`."""
    return F.col("split") == name
