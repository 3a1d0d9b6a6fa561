"""Convert a ratings stream into vote count deltas per item and rating value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.kernels.votes import cast_votes, drop_outranked
from reelrank.operators.matrix import USER_ITEM_KEY

VOTES_SCHEMA = "item_id BIGINT, rating DOUBLE, n BIGINT"

# At a few million ratings per partition, each state bucket holds a few thousand user-item pairs.
GROUPS_PER_PARTITION = 512

MIN_TIMESTAMP = -(2**63)


def compute_vote_deltas(ratings: DataFrame, num_partitions: int) -> DataFrame:
    """Return vote count deltas (`VOTES_SCHEMA`) for a stream of valid ratings.

    Only the latest rating per user-item pair counts, with timestamp ties broken by the highest rating.
    Current ratings are held in Spark state, hashed by pair into small buckets, so a batch reads and
    writes only the affected buckets. `num_partitions` must not change for the lifetime of the stream.
    """
    bucket = F.pmod(
        F.xxhash64(*USER_ITEM_KEY), F.lit(num_partitions * GROUPS_PER_PARTITION)
    )
    event_time = F.coalesce(F.unix_micros("rated_at"), F.lit(MIN_TIMESTAMP))
    bucketed = ratings.select(
        bucket.alias("group"), *USER_ITEM_KEY, event_time.alias("time"), "rating"
    )
    grouped = bucketed.mapInPandas(drop_outranked, bucketed.schema).groupBy("group")
    return grouped.applyInPandasWithState(
        cast_votes, VOTES_SCHEMA, "records BINARY", "update", "NoTimeout"
    )
