import numpy as np
import pandas as pd

from reelrank.plans import training
from tests.brute_force import (
    errors,
    root_mean_square,
    read_saved_vectors,
    select,
    solve_ridge,
    warm_start,
)
from tests.support import assert_same_rows


def test_signup_backtest_replays_ratings_chronologically(spark, data_dir):
    ratings = select(
        data_dir,
        """SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS number
        FROM (FROM rated SEMI JOIN item_factors USING (item_id) WHERE rated_at IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at, rating DESC) = 1)
        QUALIFY count(*) OVER (PARTITION BY user_id) > 20""",
    )
    item_factors = read_saved_vectors(data_dir, "item")
    held_out = ratings[ratings.number > 20]
    expected = []
    for n_given in (1, 2, 5, 10, 20):
        train = ratings[ratings.number <= n_given]
        residuals = (
            errors(held_out, solve_ridge(train, "user_id", item_factors), item_factors),
            held_out.rating - train.rating.mean(),
        )
        expected.append(
            (
                n_given,
                ratings.user_id.nunique(),
                len(held_out),
                *map(root_mean_square, residuals),
            )
        )
    columns = ["n_given", "n_users", "n_scored", "rmse", "baseline_rmse"]
    assert_same_rows(
        training.signup_backtest(spark, data_dir),
        pd.DataFrame(expected, columns=columns),
    )


def test_als_ranking_metrics_match_brute_force_ranking(spark, data_dir):
    ratings = select(data_dir, "FROM labelled SEMI JOIN item_factors USING (item_id)")
    train = ratings[ratings.split == "train"]
    catalog_ids = set(select(data_dir, "FROM movies").item_id)
    user_factors, item_factors = warm_start(train, read_saved_vectors(data_dir, "item"))
    stats = train.groupby("item_id").rating.agg(["mean", "count"]).to_dict()
    eligible_ids = {
        item
        for item in item_factors
        if item in catalog_ids and stats["count"][item] > 200
    }
    likes = ratings[
        (ratings.split == "test")
        & (ratings.rating >= 4)
        & ratings.item_id.isin(eligible_ids)
        & ratings.user_id.isin(user_factors)
    ]
    seen = train.groupby("user_id").item_id.agg(set)
    expected = []
    for method in ("model", "mean", "count"):
        best_positions, relative_positions = [], []
        for user, liked in likes.groupby("user_id").item_id.agg(set).items():
            scores = stats.get(method) or {
                item: user_factors[user] @ item_factors[item] for item in eligible_ids
            }
            ranking = sorted(
                eligible_ids - seen[user],
                key=lambda item: (-round(scores[item], 9), item),
            )
            positions = np.array([ranking.index(item) + 1 for item in liked])
            best_positions.append(positions.min())
            relative_positions.extend(positions / len(ranking))
        best_positions = np.array(best_positions)
        expected.append(
            (
                method,
                len(best_positions),
                len(relative_positions),
                np.mean(best_positions <= 20),
                np.mean(1 / best_positions),
                np.mean(relative_positions),
            )
        )
    columns = [
        "method",
        "n_users",
        "n_liked",
        "hit_rate",
        "mrr",
        "mean_relative_position",
    ]
    assert_same_rows(
        training.als_ranking_test(spark, data_dir),
        pd.DataFrame(expected, columns=columns),
    )
