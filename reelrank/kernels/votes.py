"""Track the latest rating per user-item pair in streaming state and emit count deltas as ratings change."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

# Fields are in sort-key order: the record that sorts last within a user-item pair is the latest.
RECORD_DTYPE = np.dtype(
    [("user_id", "<i8"), ("item_id", "<i8"), ("time", "<i8"), ("rating", "<f8")]
)


def _latest_record_mask(records: np.ndarray | pd.DataFrame) -> np.ndarray:
    """Return a mask selecting the latest record per user-item pair, keeping the last of any exact duplicates."""
    users, items, times, ratings = (
        np.asarray(records[name]) for name in RECORD_DTYPE.names
    )
    order = np.lexsort((ratings, times, items, users))
    is_latest = np.ones(len(order), bool)
    is_latest[order[:-1]] = (users[order[:-1]] != users[order[1:]]) | (
        items[order[:-1]] != items[order[1:]]
    )
    return is_latest


def drop_outranked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch to the latest row per user-item pair, reducing hot-key skew before the shuffle."""
    return (batch[_latest_record_mask(batch)] for batch in batches)


def cast_votes(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert ratings into the state for a group of user-item pairs and yield (item_id, rating, n) deltas.

    `n` is 1 for each rating that becomes the latest for its pair, and -1 for each rating it replaces.
    """
    stored = np.frombuffer(state.get[0] if state.exists else b"", RECORD_DTYPE)
    for batch in batches:
        records = np.concatenate(
            [
                np.rec.fromarrays(
                    [batch[name] for name in RECORD_DTYPE.names], RECORD_DTYPE
                ),
                stored,
            ]
        )
        is_latest = _latest_record_mask(records)
        deltas = is_latest.astype(np.int64) - (np.arange(len(records)) >= len(batch))
        stored = records[is_latest]
        changed = records[deltas != 0]
        state.update((stored.tobytes(),))
        yield pd.DataFrame(
            {
                "item_id": changed["item_id"],
                "rating": changed["rating"],
                "n": deltas[deltas != 0],
            }
        )
