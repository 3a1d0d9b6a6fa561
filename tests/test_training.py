import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from reelrank.functions.splitting import TRAIN, in_split
from reelrank.operators.matrix import split_cells, training_cells, training_ratings
from reelrank.operators.training import AlsSettings, fit, fit_ratings, fit_models
from reelrank.plans import training
from reelrank.plans.inputs import read_ratings
from reelrank.session import overridden
from tests.brute_force import (
    errors,
    root_mean_square,
    read_saved_vectors,
    filter_scorable,
    select,
    solve_ridge,
    build_vector_table,
    to_vector_dict,
    warm_start,
)
from tests.support import (
    add_file,
    assert_same_rows,
    stopped_before_publishing,
    write_tables,
    get_modification_times,
)


def split_user_item_factors(factors_df) -> tuple[pd.DataFrame, pd.DataFrame]:
    factors = factors_df.toPandas()
    return factors[factors.side == "user"], factors[factors.side == "item"]


def build_factor_table(ratings, user_factors, item_factors) -> pd.DataFrame:
    tables = {
        "user": build_vector_table(user_factors, ratings.user_id, "id"),
        "item": build_vector_table(item_factors, ratings.item_id, "id"),
    }
    return pd.concat(tables, names=["side"]).reset_index("side")


def test_user_factors_are_optimal_given_item_factors(spark, data_dir):
    result_df = training.als_fit(spark, data_dir)
    train = select(data_dir, "FROM labelled WHERE split = 'train'")
    item_factors = to_vector_dict(split_user_item_factors(result_df)[1], "id")
    user_factors = solve_ridge(train, "user_id", item_factors)
    assert set(item_factors) == set(train.item_id)
    assert_same_rows(
        result_df, build_factor_table(train, user_factors, item_factors), 1e-5
    )
    assert (
        root_mean_square(errors(train, user_factors, item_factors))
        <= 0.75 * train.rating.std()
    )


def test_fit_from_ratings_matches_fit_from_materialized_cells(spark, messy_dir):
    ratings_df = read_ratings(spark, messy_dir)
    settings = AlsSettings(rank=3, iterations=1)
    ratings_model = fit_ratings(training_ratings(ratings_df), settings)
    cells_model = fit(training_cells(ratings_df), settings)
    assert_same_rows(ratings_model.vectors(), cells_model.vectors().toArrow())


def test_models_trained_in_one_pass_are_independent(spark, messy_dir):
    cells_df = split_cells(read_ratings(spark, messy_dir))
    settings = [AlsSettings(2, 2, 0.3), AlsSettings(5, 2)]
    batched_model = fit_models(
        cells_df, settings, [F.lit(True), in_split(TRAIN)]
    ).model(1)
    standalone_model = fit(cells_df.where(in_split(TRAIN)).repartition(5), settings[1])
    assert_same_rows(batched_model.vectors(), standalone_model.vectors().toArrow())


@pytest.mark.parametrize(
    "wrong",
    [{"rank": 0}, {"iterations": 0}, {"regularisation": 0.0}, {"confidence": -1.0}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(**wrong)


def test_predictions_beat_mean_baseline_and_match_mllib_als(spark, sample_dir):
    ratings = select(sample_dir, "FROM labelled")
    ratings = ratings.assign(
        user=ratings.user_id.factorize()[0], item=ratings.item_id.factorize()[0]
    )
    train = ratings[ratings.split == "train"]
    test = filter_scorable(ratings[ratings.split == "test"], train)
    result_df = training.als_predict(spark, sample_dir)
    assert_same_rows(result_df.drop("prediction"), test[["user_id", "item_id"]])
    predictions = test.merge(result_df.distinct().toPandas(), validate="many_to_one")
    rmse = root_mean_square(predictions.rating - predictions.prediction)
    assert rmse <= 0.9 * root_mean_square(test.rating - train.rating.mean())
    mllib_model = ALS(rank=8, maxIter=5, regParam=0.1, seed=5).fit(
        spark.createDataFrame(train)
    )
    mllib_predictions = mllib_model.transform(spark.createDataFrame(test)).toPandas()
    assert rmse <= 1.02 * root_mean_square(
        mllib_predictions.rating - mllib_predictions.prediction
    )


def test_held_out_ratings_do_not_leak_into_training(spark, messy_dir, tmp_path):
    modified_ratings = select(
        messy_dir,
        "SELECT user_id, item_id, if(split = 'train', rating, 99) FROM labelled",
    )
    input_dir = write_tables(
        tmp_path, ratings=list(modified_ratings.itertuples(index=False))
    )
    assert_same_rows(
        training.als_predict(spark, input_dir),
        training.als_predict(spark, messy_dir).toArrow(),
    )


def test_implicit_fit_minimises_the_loss_over_all_pairs(spark, data_dir):
    user_factors, item_factors = split_user_item_factors(
        training.als_implicit_fit(spark, data_dir)
    )
    pairs = select(data_dir, "SELECT DISTINCT user_id, item_id FROM rated")
    assert (
        dict(zip(user_factors.id, user_factors.n_seen))
        == pairs.user_id.value_counts().to_dict()
    )
    assert (
        dict(zip(item_factors.id, item_factors.n_seen))
        == pairs.item_id.value_counts().to_dict()
    )
    x, y = (
        np.array(factors.features.tolist(), dtype=float)
        for factors in (user_factors, item_factors)
    )
    observed = np.zeros((len(x), len(y)), dtype=bool)
    observed[
        pd.Index(user_factors.id).get_indexer(pairs.user_id),
        pd.Index(item_factors.id).get_indexer(pairs.item_id),
    ] = True
    loss = 0.1 * (
        user_factors.n_seen @ (x**2).sum(axis=1)
        + item_factors.n_seen @ (y**2).sum(axis=1)
    )
    for vector, preferences in zip(x, observed):
        weights = np.where(preferences, 10.0, 1.0)
        optimal_vector = np.linalg.solve(
            (y.T * weights) @ y + 0.1 * preferences.sum() * np.eye(8),
            y.T @ (weights * preferences),
        )
        assert np.abs(vector - optimal_vector).max() < 1e-5
        loss += weights @ (preferences - y @ vector) ** 2
    assert loss <= 0.9 * 10 * len(pairs)


def expected_warm_start_factors(data_dir: str) -> pd.DataFrame:
    ratings = select(data_dir, "FROM rated SEMI JOIN item_factors USING (item_id)")
    return build_factor_table(
        ratings, *warm_start(ratings, read_saved_vectors(data_dir, "item"))
    )


def test_warm_start_matches_reference_als(spark, data_dir):
    assert_same_rows(
        training.als_warm_start(spark, data_dir), expected_warm_start_factors(data_dir)
    )


def test_user_ratings_can_span_arrow_batches(spark, messy_dir):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            training.als_warm_start(spark, messy_dir),
            expected_warm_start_factors(messy_dir),
        )


def test_warm_start_resumes_from_last_completed_iteration(spark, messy_dir, output):
    for failure_point in ("item_vectors/version=2", "/model"):
        with stopped_before_publishing(failure_point):
            training.als_warm_start(spark, messy_dir, output.path)
    mtimes_before = get_modification_times(output / "item_vectors")
    assert_same_rows(
        training.als_warm_start(spark, messy_dir, output.path),
        expected_warm_start_factors(messy_dir),
    )
    assert get_modification_times(output / "item_vectors") == mtimes_before


def test_warm_start_resume_rejects_changed_ratings(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path, ratings=[(1, 1, 3.0)], item_factors=[(1, [1.0] * 8)]
    )
    training.als_warm_start(spark, input_dir, output.path, iterations=1)
    add_file(input_dir, "ratings", [(2, 1, 4.0)])
    with pytest.raises(ValueError, match="other settings or inputs"):
        training.als_warm_start(spark, input_dir, output.path, iterations=1)


def test_early_stopping_matches_reference_als(spark, data_dir):
    ratings = select(data_dir, "FROM labelled SEMI JOIN item_factors USING (item_id)")
    item_factors = read_saved_vectors(data_dir, "item")
    train = ratings[ratings.split == "train"]
    validation = ratings[ratings.split == "validation"]
    history = []
    while len(history) < 2 or history[-1][1] < 0.98 * history[-2][1]:
        user_factors = solve_ridge(train, "user_id", item_factors)
        item_factors = solve_ridge(train, "item_id", user_factors)
        residuals = errors(train, user_factors, item_factors)
        l2_penalty = sum(
            user_factors[u] @ user_factors[u] + item_factors[i] @ item_factors[i]
            for u, i in zip(train.user_id, train.item_id)
        )
        rmse_values = root_mean_square(residuals), root_mean_square(
            errors(validation, user_factors, item_factors)
        )
        history.append(
            (len(history) + 1, residuals @ residuals + 0.1 * l2_penalty, *rmse_values)
        )
    expected = pd.DataFrame(
        history, columns=["round_no", "objective", "train_rmse", "validation_rmse"]
    )
    assert_same_rows(training.als_early_stop(spark, data_dir), expected)
