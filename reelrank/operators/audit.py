"""Read-only data quality checks for rating tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import total
from reelrank.functions.splitting import TRAIN, in_split
from reelrank.operators.joins import attach, prefilter_by_keys
from reelrank.operators.matrix import USER_ITEM_KEY, is_valid_row
from reelrank.sources.workspace import materialize


def audit_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a one-row profile of the rating matrix, counting data issues that would distort charts and models.

    The table is scanned once and aggregated in stages: by distinct row, by user-item pair, then by user and by item.
    """
    pair_counts = _counts_per_pair(ratings)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in pair_counts.columns
        if name not in USER_ITEM_KEY
    )
    id_counts = pair_counts.groupingSets(
        [["user_id"], ["item_id"]], *USER_ITEM_KEY
    ).agg(
        (F.grouping("user_id") == 1).alias("is_item"),
        F.coalesce(*USER_ITEM_KEY).alias("id"),
        *sum_exprs,
    )
    catalog_ids = catalog.select(
        F.lit(True).alias("is_item"),
        F.col("item_id").alias("id"),
        F.lit(True).alias("listed"),
    )
    is_item = F.col("is_item")
    has_id = F.col("id").isNotNull()
    is_valid_item = is_item & has_id
    n_users = F.count_if(~is_item & has_id)
    n_items = F.count_if(is_valid_item)
    profile = id_counts.join(catalog_ids, ["is_item", "id"], "left").agg(
        total("n_rows", is_item).alias("n_rows"),
        total("n_rows", is_item & ~has_id).alias("n_unusable"),
        n_users.alias("n_users"),
        n_items.alias("n_items"),
        total("n_pairs", is_valid_item).alias("n_pairs"),
        F.try_divide(
            total("n_pairs", is_valid_item), n_users.cast("double") * n_items
        ).alias("density"),
        *(
            total(name, is_valid_item).alias(name)
            for name in ("n_repeats", "n_conflicting_pairs", "n_off_scale")
        ),
        total("n_rows", is_valid_item & F.col("listed").isNull()).alias(
            "n_uncatalogued"
        ),
        F.count("listed").alias("n_rated_items"),
    )
    n_catalog = catalog.agg(F.count("*")).scalar()
    return profile.withColumn(
        "n_unrated_items", n_catalog - F.col("n_rated_items")
    ).drop("n_rated_items")


def _counts_per_pair(ratings: DataFrame) -> DataFrame:
    """Compute audit counts per user-item pair. Invalid rows are grouped into a single pair with null ids."""
    masked = ratings.select(
        [F.when(is_valid_row(), F.col(name)).alias(name) for name in ratings.columns]
    )
    distinct_rows = masked.groupBy(masked.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.groupBy(USER_ITEM_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.lit(1).alias("n_pairs"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        (F.min("rating") < F.max("rating")).cast("int").alias("n_conflicting_pairs"),
        total("copies", ~F.col("rating").between(*defaults.RATING_SCALE)).alias(
            "n_off_scale"
        ),
    )


def cold_start_report(cells: DataFrame) -> DataFrame:
    """Report each split's size and the number of ratings whose user or item is missing from the training split."""

    def appears_in_train(key: str) -> Column:
        """Flag ids in the training split. Expects one row per id and split, so a window has at most three rows."""
        return F.bool_or(in_split(TRAIN)).over(Window.partitionBy(key))

    items = materialize(
        cells.select("item_id", "split")
        .distinct()
        .withColumn("item_known", appears_in_train("item_id"))
    )
    user_stats = (
        attach(cells, items.select("item_id", "item_known").distinct(), "item_id")
        .groupBy("user_id", "split")
        .agg(
            F.sum("n").alias("n"),
            total("n", F.col("item_known")).alias("n_of_known_items"),
        )
        .withColumn("user_known", appears_in_train("user_id"))
    )
    split_stats = user_stats.groupBy("split").agg(
        F.sum("n").alias("n_ratings"),
        F.count("*").alias("n_users"),
        total("n", ~F.col("user_known")).alias("n_unknown_user"),
        F.sum(F.col("n") - F.col("n_of_known_items")).alias("n_unknown_item"),
        total("n_of_known_items", F.col("user_known")).alias("n_scorable"),
    )
    return split_stats.join(
        items.groupBy("split").agg(F.count("*").alias("n_items")), "split"
    ).select(
        "split",
        "n_ratings",
        "n_users",
        "n_items",
        "n_unknown_user",
        "n_unknown_item",
        "n_scorable",
    )


def check_signups(
    new_ratings: DataFrame, catalog: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Report each new user's invalid row counts, whether their id is taken, and whether they rated enough items."""
    batch = new_ratings.filter(F.col("user_id").isNotNull())
    in_range = F.col("rating").between(*defaults.SIGNUP_SCALE).eqNullSafe(True)
    in_catalog = F.col("catalogued").isNotNull()
    user_stats = (
        attach(
            batch,
            catalog.select("item_id", F.lit(True).alias("catalogued")),
            "item_id",
            "left",
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~in_range).alias("n_bad_ratings"),
            F.count_if(~in_catalog).alias("n_unknown_items"),
            F.count_distinct(F.when(in_range & in_catalog, F.col("item_id"))).alias(
                "n_items"
            ),
        )
    )
    existing_ids = (
        prefilter_by_keys(ratings, batch, "user_id")
        .select("user_id", F.lit(True).alias("id_taken"))
        .distinct()
    )
    report = user_stats.join(existing_ids, "user_id", "left").fillna(
        {"id_taken": False}
    )
    return report.withColumn(
        "ready", (F.col("n_items") >= defaults.SIGNUP_MIN_ITEMS) & ~F.col("id_taken")
    )
