"""Select users for data erasure and count their rows. Invalid rows are included."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_inactive_users(ratings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return users whose latest rating is before `cutoff`. Users with no timestamps are not considered inactive."""
    last_activity = ratings.groupBy("user_id").agg(F.max("rated_at").alias("latest"))
    return last_activity.filter(F.col("latest") < cutoff).select("user_id")


def count_rows_per_user(users: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add each user's row count in each table, as a column named after the table. `users` must be distinct."""
    for table_name, df in tables.items():
        users = users.join(
            df.groupBy("user_id").agg(F.count("*").alias(table_name)), "user_id", "left"
        )
    return users.fillna(0, list(tables))
