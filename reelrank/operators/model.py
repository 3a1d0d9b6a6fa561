"""Latent factor model that predicts a rating as the dot product of a user vector and an item vector."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.operators.joins import attach, fits_broadcast, prefetch_table_sizes


def infer_vector_dimension(vectors: DataFrame) -> int:
    """Return the dimension shared by all `features` vectors, or 1 if the table is empty."""
    first_row = vectors.select(F.size("features")).first()
    return first_row[0] if first_row else 1


@dataclass(frozen=True)
class FactorModel:
    """Factor tables `users` (user_id, features) and `items` (item_id, features). Fitted tables also have n_ratings."""

    users: DataFrame
    items: DataFrame
    rank: int
    settings: Mapping = field(default_factory=dict)

    def score(
        self,
        pairs: DataFrame,
        output_col: str = "prediction",
        keep_unknown: bool = False,
        distinct: bool = False,
    ) -> DataFrame:
        """Add the unclipped prediction. Rows missing a vector are dropped, or get null if `keep_unknown` is set.

        Set `distinct` only if `pairs` has just the two id columns and no duplicates. This enables a cheaper
        join when the user table is too large to broadcast.
        """
        prefetch_table_sizes(self.users, self.items)
        how = "left" if keep_unknown else "inner"
        if (
            distinct
            and not keep_unknown
            and fits_broadcast(self.items)
            and not fits_broadcast(self.users)
        ):
            joined = self._attach_once_per_user(pairs)
        else:
            joined = attach(pairs, self.users, "user_id", how)
        joined = joined.select(*pairs.columns, F.col("features").alias("_user"))
        joined = attach(joined, self.items, "item_id", how)
        return joined.select(
            *pairs.columns, dot("_user", "features", self.rank).alias(output_col)
        )

    def _attach_once_per_user(self, pairs: DataFrame) -> DataFrame:
        """Join user vectors to the distinct pairs whose ids are in the model, using one shuffle to group and join.

        Each user is grouped into a single row bounded by the model's item count, so the join needs no salting.
        """
        known_item_pairs = attach(pairs, self.items, "item_id", "left_semi")
        items_by_user = known_item_pairs.groupBy("user_id").agg(
            F.collect_set("item_id").alias("item_id")
        )
        return items_by_user.join(self.users.hint("merge"), "user_id").withColumn(
            "item_id", F.explode("item_id")
        )

    def in_single_precision(self) -> "FactorModel":
        features = {"features": F.col("features").cast("array<float>")}
        return replace(
            self,
            users=self.users.withColumns(features),
            items=self.items.withColumns(features),
        )

    def vectors(self) -> DataFrame:
        """Return a fitted model's user and item vectors as one table of (side, id, n_ratings, features)."""
        users, items = (
            table.select(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").alias("id"),
                "n_ratings",
                "features",
            )
            for side, table in (("user", self.users), ("item", self.items))
        )
        return users.unionByName(items)
