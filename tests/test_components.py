import numpy as np
import pytest

from reelrank.plans.statistics import rating_graph_components
from tests.brute_force import find_connected_components, select
from tests.support import assert_same_rows, write_tables


def test_connected_components_match_brute_force(spark, data_dir):
    assert_same_rows(
        rating_graph_components(spark, data_dir),
        find_connected_components(select(data_dir, "FROM rated")),
    )


@pytest.mark.parametrize(
    "items", [range(20_000), np.random.default_rng(1).permutation(300).tolist()]
)
def test_connected_components_on_long_path_graphs(spark, tmp_path, items):
    ratings = [
        (user, items[user + offset], 3.0)
        for user in range(len(items) - 1)
        for offset in (0, 1)
        if user != 40
    ]
    input_dir = write_tables(tmp_path, ratings=ratings)
    result = rating_graph_components(spark, input_dir)
    assert_same_rows(result, find_connected_components(select(input_dir, "FROM rated")))
    assert {row.n_items for row in result.collect()} == {41, len(items) - 41}
