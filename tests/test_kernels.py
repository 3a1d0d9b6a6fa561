"""Test that executor-side kernels produce the same results regardless of Arrow batch boundaries."""

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.kernels.arrays import (
    sum_by_sorted_key,
    pack_users,
    partial_sums,
    unpack_users,
)

no_deadline = settings(deadline=None, database=None)
sorted_ids = st.lists(st.integers(-3, 6), min_size=1, max_size=120).map(sorted)
small_vectors = st.lists(
    st.lists(st.integers(-2, 2), min_size=2, max_size=2), min_size=1, max_size=200
)


@no_deadline
@given(sorted_ids, st.integers(1, 9))
def test_partial_sums_are_merged_across_batches(keys, batch_size):
    sums = np.arange(len(keys) * 3.0).reshape(-1, 3)
    batches = pa.Table.from_batches([partial_sums(np.array(keys), sums)]).to_batches(
        batch_size
    )
    actual_keys, totals = map(np.concatenate, zip(*sum_by_sorted_key(batches)))
    expected = pd.DataFrame(sums).groupby(np.array(keys)).sum()
    assert (actual_keys.tolist(), totals.tolist()) == (
        expected.index.tolist(),
        expected.values.tolist(),
    )


@no_deadline
@given(sorted_ids, st.integers(1, 3))
def test_pack_users_round_trips_and_keeps_each_user_in_one_block(users, batch_size):
    table = pa.table({"user_id": users, "place": range(len(users))})
    blocks = list(unpack_users(pack_users(table.to_batches(batch_size))))
    assert pa.concat_tables(blocks) == table
    assert sum(len(block["user_id"].unique()) for block in blocks) == len(set(users))
