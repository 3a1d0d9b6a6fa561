import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.functions.numbers import round_to_thousandths
from reelrank.plans import charts
from tests.support import collect_sorted_rows, write_tables


def test_rounding_matches_python_float_formatting(spark):
    half_star_means = [
        np.arange(count, 10 * count + 1) / 2 / count
        for count in (*range(1, 201), 400, 1000, 2000)
    ]
    means = np.unique(
        np.concatenate(
            [*half_star_means, [4.0625, 3.1875, 4.0005, 2.0035, 0.0005, 1e6 + 0.0005]]
        )
    )
    means = np.concatenate([means, -means])
    rounded = (
        spark.createDataFrame(pa.table({"mean": means}))
        .select("mean", round_to_thousandths(F.col("mean")))
        .toArrow()
    )
    assert rounded[1].to_pylist() == [
        int(f"{mean:.3f}".replace(".", "")) for mean in rounded[0].to_pylist()
    ]


def test_chart_from_raw_lines(spark, tmp_path, caplog):
    # The movies and malformed lines are synthetic test data.
    ratings_by_item = {10: [4, 5, 3], 20: [4, 4, 4], 30: [5, 5], 99: [5, 5, 5]}
    lines = [
        f"1::{item}::{value}"
        for item, values in ratings_by_item.items()
        for value in values
    ] + ["x::30::5", "1::30::x", ""]
    catalog = ["10::Alpha", "20::Beta", "30::Gamma", "40::Delta", "10::Omega", "no id"]
    input_dir = write_tables(
        tmp_path,
        rating_lines=[(n, "f", line) for n, line in enumerate(lines)],
        movie_lines=list(enumerate(catalog)),
    )
    chart = charts.top_rated_items(spark, input_dir, min_ratings=2)
    assert collect_sorted_rows(chart) == [
        (1, 10, "Omega", 4.0, 3),
        (2, 20, "Beta", 4.0, 3),
        (3, 10, "Alpha", 4.0, 3),
    ]
    assert "3 rating lines and 1 catalog lines are malformed" in caplog.text
    assert collect_sorted_rows(
        charts.rating_shortlist(spark, input_dir, min_ratings=1, length=1)
    ) == [(1, 30, "Gamma", 5.0)]


def test_medians_of_odd_and_even_counts(spark, tmp_path):
    ratings_by_item = {1: [1, 1, 2, 5, 5], 2: [1, 2, 5, 5], 3: [4, 4], 4: [3]}
    ratings = [
        (user, item, value)
        for item, values in ratings_by_item.items()
        for user, value in enumerate(values)
    ]
    input_dir = write_tables(
        tmp_path, ratings=ratings, movies=[(item,) for item in ratings_by_item]
    )
    medians = charts.most_rated_items(spark, input_dir).select(
        "position", "median_rating"
    )
    assert collect_sorted_rows(medians) == [(1, 2), (2, 3.5), (3, 4), (4, 3)]
