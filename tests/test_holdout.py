import hashlib

import pytest

from reelrank.functions.splitting import SPLITS, SplitRule
from reelrank.plans import holdout
from tests import brute_force
from tests.support import collect_sorted_rows, write_tables


def bucket(user: int, item: int, seed: int = 0, n_buckets: int = 10) -> int:
    return (
        int(hashlib.md5(f"{seed}:{user}:{item}".encode()).hexdigest()[:8], 16)
        % n_buckets
    )


def test_splits_are_written_using_given_weights_and_seed(spark, tmp_path, output):
    ratings = sorted(
        [(user, item, 3.0) for user in (-1, 0, 2**40) for item in range(40)] * 2
    )
    holdout.split_ratings(
        spark,
        write_tables(tmp_path, ratings=ratings),
        (2, 0, 5),
        seed=9,
        output_dir=output.path,
    )
    splits = {
        name: (output / "splits/version=0" / name).read()
        for name in (*SPLITS, "held_out_pairs")
    }
    assert collect_sorted_rows(splits["train"]) == [
        row for row in ratings if bucket(*row[:2], 9, 7) < 2
    ]
    assert collect_sorted_rows(splits["validation"]) == []
    assert collect_sorted_rows(splits["test"]) == [
        row for row in ratings if bucket(*row[:2], 9, 7) >= 2
    ]
    assert collect_sorted_rows(splits["held_out_pairs"]) == [
        (*row[:2], "test") for row in collect_sorted_rows(splits["test"])
    ]


@pytest.mark.parametrize("weights", [(0, 0, 0), (6, 4), (0.6, 0.2, 0.2), (6, -2, 2)])
def test_invalid_split_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weights"):
        SplitRule(weights)


@pytest.mark.parametrize(
    "buckets, expected", [(range(6), (1, 4.0, None, 0)), ((8, 9), (0, None, None, 0))]
)
def test_baseline_rmse_requires_both_train_and_test_rows(
    spark, tmp_path, buckets, expected
):
    item = next(item for item in range(99) if bucket(1, item) in buckets)
    assert collect_sorted_rows(
        holdout.baseline_rmse(spark, write_tables(tmp_path, ratings=[(1, item, 4.0)]))
    ) == [expected]


def test_saved_biases_reproduce_final_test_rmse(spark, messy_dir, output):
    last_iteration = max(
        holdout.bias_baseline_fit(spark, messy_dir, output.path, iterations=2).collect()
    )
    model_dir = output / "offsets/version=0"
    user_biases, item_biases = (
        dict((model_dir / name).read().collect()) for name in ("users", "items")
    )
    test = brute_force.select(messy_dir, "FROM labelled WHERE split = 'test'")
    predicted = (
        model_dir.read_json("model.json")["mean"]
        + test.user_id.map(user_biases)
        + test.item_id.map(item_biases)
    )
    assert (last_iteration.round_no, last_iteration.test_rmse) == (
        2,
        pytest.approx(brute_force.root_mean_square(test.rating - predicted)),
    )
