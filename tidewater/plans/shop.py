"""Shop behaviour log jobs: counts, rankings, per-user and per-category totals.

The log (``shop_actions``) is a dump with no key: repeated rows, odd behaviour
types (``PV``, ``Buy``, ``share``, empty, null) and outlying times are all
kept and counted as they are.  Behaviour types compare as exact text.  All
aggregates are partial/final, so a crawler user or a handful of popular items
are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import utc_date_of_s
from tidewater.operators.ranking import rank_top, top_k
from tidewater.operators.sketches import frequent_items
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

BEHAVIORS = ("pv", "buy", "cart", "fav")


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "shop_actions")


def _is(kind: str):
    return F.col("behavior_type") == F.lit(kind)


def behavior_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows of the log."""
    return _actions(spark, base_dir).agg(F.count(F.lit(1)).alias("row_count"))


def behavior_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct users."""
    return _actions(spark, base_dir).agg(F.count_distinct("user_id").alias("user_count"))


def behavior_type_ranking_of(actions: DataFrame) -> DataFrame:
    """Rows per behaviour type, ranked by count (ties by type, null last).

    The ranking window runs over the aggregated table, one row per distinct
    behaviour type.
    """
    counts = actions.groupBy("behavior_type").agg(F.count(F.lit(1)).alias("cnt"))
    order = Window.orderBy(F.col("cnt").desc(), F.col("behavior_type").asc_nulls_last())
    return counts.select(F.row_number().over(order).alias("rank"), "behavior_type", "cnt")


def behavior_type_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavior_type_ranking_of(_actions(spark, base_dir))


def top_purchased_items(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` items bought most often (ties by item id)."""
    buys = _actions(spark, base_dir).where(_is("buy"))
    counts = buys.groupBy("item_id").agg(F.count(F.lit(1)).alias("buy_count"))
    ranked = top_k(counts, n, [F.col("buy_count").desc(), F.col("item_id").asc()])
    return ranked.select("rank", "item_id", "buy_count")


def top_buy_cart_users(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with most purchases plus cart additions, each with a sentence."""
    rows = _actions(spark, base_dir).where(_is("buy") | _is("cart"))
    totals = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    ranked = top_k(totals, n, [F.col("total").desc(), F.col("user_id").asc()])
    message = F.format_string("user %d buy and cart total %d", F.col("user_id"), F.col("total"))
    return ranked.select("rank", "user_id", "total", message.alias("message"))


def behavior_sums(actions: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of ``pv``, ``buy``, ``cart`` and ``fav`` rows per key (zero when absent)."""
    return actions.groupBy(*keys).agg(
        *[F.count_if(_is(b)).alias(f"{b}_sum") for b in BEHAVIORS]
    )


def user_behavior_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: page views, purchases, cart additions and favourites."""
    return behavior_sums(_actions(spark, base_dir), ["user_id"])


def day_totals_of(actions: DataFrame) -> DataFrame:
    """Per user and UTC day of ``ts``: the behaviour counts of that day's slice.

    This is the unit of the per-user totals table: each load of a day writes a
    new version of that day's rows and readers take the newest, so reloading a
    day never double counts.
    """
    return behavior_sums(actions.withColumn("day", utc_date_of_s(F.col("ts"))), ["user_id", "day"])


def totals_from_days(day_totals: DataFrame) -> DataFrame:
    """Fold per-day rows into per-user totals and the number of days loaded."""
    return day_totals.groupBy("user_id").agg(
        *[F.sum(f"{b}_sum").cast("long").alias(f"{b}_sum") for b in BEHAVIORS],
        F.count_distinct("day").alias("loaded_days"),
    )


def load_day(actions: DataFrame, day, table_path: str, load_id: int | None = None) -> None:
    """Upsert one UTC day of the log into the per-user totals table at ``table_path``.

    Each load of a day is a new version ``day=<day>/load=<load_id>`` (by default
    the current time in nanoseconds); readers use only the newest version of
    every day, so loading a day again replaces its contribution, other days
    are untouched and nothing is deleted.
    """
    import posixpath
    import time

    version = load_id if load_id is not None else time.time_ns()
    # A range of raw times reaches the scan, so a load reads only that day's row groups.
    start = F.unix_date(F.lit(day).cast("date")).cast("long") * 86_400
    of_day = actions.where((F.col("ts") >= start) & (F.col("ts") < start + 86_400))
    rows = behavior_sums(of_day, ["user_id"])
    rows.write.mode("errorifexists").parquet(posixpath.join(table_path, f"day={day}", f"load={version}"))


def read_user_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The per-user totals table: the newest load of every day, folded together."""
    loads = spark.read.parquet(table_path)
    newest = loads.groupBy("day").agg(F.max("load").alias("load"))
    return totals_from_days(loads.join(newest, ["day", "load"]))


def user_totals_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user totals table after every day slice of the log has been merged."""
    return totals_from_days(day_totals_of(_actions(spark, base_dir)))


def category_behavior_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: behaviour counts, distinct users and buyers, purchases per view."""
    actions = _actions(spark, base_dir)
    funnel = actions.groupBy("category_id").agg(
        F.count_if(_is("pv")).alias("pv"),
        F.count_if(_is("cart")).alias("cart"),
        F.count_if(_is("fav")).alias("fav"),
        F.count_if(_is("buy")).alias("buy"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(_is("buy"), F.col("user_id"))).alias("buyers"),
    )
    ratio = F.when(F.col("pv") == 0, F.lit(None)).otherwise(F.col("buy") / F.col("pv"))
    return funnel.withColumn("buy_per_pv", ratio.cast("double"))


def category_top_items(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most purchased items of each category (ties by item id)."""
    buys = _actions(spark, base_dir).where(_is("buy"))
    counts = buys.groupBy("category_id", "item_id").agg(F.count(F.lit(1)).alias("buy_count"))
    ranked = rank_top(counts, ["category_id"], [F.col("buy_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("category_id", "rank", "item_id", "buy_count")


def hourly_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per UTC hour of ``ts`` and behaviour type."""
    actions = _actions(spark, base_dir)
    hour = (F.floor(F.col("ts") / 3600) * 3600).cast("long")
    counts = actions.groupBy(hour.alias("h"), "behavior_type").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        F.timestamp_seconds("h").alias("window_start"),
        F.timestamp_seconds(F.col("h") + 3600).alias("window_end"),
        "behavior_type", "cnt",
    )


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: actions, distinct active users and distinct buyers."""
    actions = _actions(spark, base_dir).withColumn("day", utc_date_of_s(F.col("ts")))
    return actions.groupBy("day").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(_is("buy"), F.col("user_id"))).alias("buyers"),
    )


def approx_category_unique_users(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users per category from mergeable HLL sketches.

    ``lg_k = 16`` gives a relative standard error of about 0.4% with at most
    32 KB of sketch per category (far less for small ones, which stay in the
    sketch's sparse mode); partial sketches merge map-side.
    """
    actions = _actions(spark, base_dir)
    return actions.groupBy("category_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_estimate")
    )


def approx_frequent_items(spark: SparkSession, base_dir: str, min_share: float = 0.005) -> DataFrame:
    """Items drawing at least ``min_share`` of page views, in one pass with bounded error."""
    views = _actions(spark, base_dir).where(_is("pv"))
    return frequent_items(views, "item_id", min_share)


# Jobs of this module that take (spark, table folder).
JOBS = (
    "behavior_row_count",
    "behavior_distinct_users",
    "behavior_type_ranking",
    "top_purchased_items",
    "top_buy_cart_users",
    "user_behavior_totals",
    "user_totals_merge",
    "category_behavior_funnel",
    "category_top_items",
    "hourly_behavior_counts",
    "daily_active_users",
    "approx_category_unique_users",
    "approx_frequent_items",
)
