"""Market-tick jobs: candles, daily summaries, lateness audits, cleansing and record highs.

Inputs are the ``ticks`` feed (arrival order ``seq``, event time ``ts_ms``),
the ``price_moves`` change feed and the ``instruments`` reference list.  Every
function ``name(spark, base_dir)`` reads the tables below ``base_dir``; the
``*_of`` functions take DataFrames so stream jobs and tests can reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import exact_decimal
from tidewater.functions.time import format_in_zone, utc_date_of_ms
from tidewater.operators.candles import ohlc
from tidewater.operators.lateness import kept_by_watermark
from tidewater.operators.ordered import Agg, prior_max, running
from tidewater.operators.windows import as_instants, with_tumbling
from tidewater.session import use_utc
from tidewater.sources.tables import read_table

MINUTE_MS = 60_000
CANDLE_ZONE = "Asia/Shanghai"


def _priced(ticks: DataFrame) -> DataFrame:
    return ticks.where(F.col("price").isNotNull())


def minute_candles_of(ticks: DataFrame, zone: str = CANDLE_ZONE) -> DataFrame:
    """One-minute candles with no disorder allowed, labelled by window end in ``zone``.

    Ticks without a price play no part.  A tick is dropped when an earlier
    arrival already reached the end of its window.  Prices are rounded half-up
    to two places.
    """
    marked = prior_max(_priced(ticks), "seq", "ts_ms")
    windowed = with_tumbling(marked, "ts_ms", MINUTE_MS)
    kept = windowed.where(kept_by_watermark(F.col("prior_max"), F.col("window_end")))
    candles = ohlc(kept, ["stock_id", "window_end"], rounding=2, count_col=None)
    return candles.select(
        format_in_zone(F.timestamp_millis("window_end"), zone).alias("stock_time"),
        "stock_id", "open_price", "highest_price", "lowest_price", "close_price",
    )


def ohlc_candles_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candles the tick stream job prints and stores (its batch equivalent)."""
    use_utc(spark)
    return minute_candles_of(read_table(spark, base_dir, "ticks"))


def multi_interval_candles_of(ticks: DataFrame, minutes=(1, 5, 60)) -> DataFrame:
    """Candles of several window sizes in one pass.

    Each priced tick is expanded to one row per size; the drop rule is tested
    per size; one aggregation (one shuffle) builds all sizes together.
    """
    marked = prior_max(_priced(ticks), "seq", "ts_ms")
    sizes = F.explode(F.array(*[F.lit(m) for m in minutes])).alias("interval_minutes")
    per_size = marked.select("*", sizes)
    width = F.col("interval_minutes").cast("long") * F.lit(MINUTE_MS)
    start = F.floor(F.col("ts_ms") / width).cast("long") * width
    per_size = per_size.withColumn("window_start", start).withColumn("window_end", start + width)
    kept = per_size.where(kept_by_watermark(F.col("prior_max"), F.col("window_end")))
    candles = ohlc(kept, ["stock_id", "interval_minutes", "window_start", "window_end"], rounding=2)
    candles = as_instants(candles, 1, "window_start", "window_end")
    return candles.select(
        "stock_id", F.col("interval_minutes").cast("int").alias("interval_minutes"),
        "window_start", "window_end", "open_price", "highest_price", "lowest_price",
        "close_price", "tick_count",
    )


def multi_interval_candles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-, five- and sixty-minute candles per instrument."""
    use_utc(spark)
    return multi_interval_candles_of(read_table(spark, base_dir, "ticks"))


def candle_table_of(ticks: DataFrame) -> DataFrame:
    """Unrounded one-minute candles over every priced tick; nothing is late.

    This is the state an upserting candle table converges to: it depends only
    on the set of ticks, not on batches or their order.
    """
    windowed = with_tumbling(_priced(ticks), "ts_ms", MINUTE_MS)
    candles = ohlc(windowed, ["stock_id", "window_start", "window_end"])
    return as_instants(candles, 1, "window_start", "window_end")


def ohlc_candle_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-minute candle table after every tick has been merged."""
    use_utc(spark)
    return candle_table_of(read_table(spark, base_dir, "ticks"))


def daily_instrument_summary_of(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily open/high/low/close, tick count and change from the start price per listed instrument.

    Candles are built first and joined to the reference list afterwards, so
    the join sees one row per instrument and day instead of every tick.
    """
    daily = ohlc(
        _priced(ticks).withColumn("trade_date", utc_date_of_ms(F.col("ts_ms"))),
        ["stock_id", "trade_date"],
    )
    listed = instruments.select("stock_id", "name", "start_price")
    joined = daily.join(listed, "stock_id")
    return joined.select(
        "stock_id", "name", "trade_date", "open_price", "highest_price", "lowest_price",
        "close_price", "tick_count",
        (F.col("close_price") - F.col("start_price")).alias("change_from_start"),
    )


def daily_instrument_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_instrument_summary_of(
        read_table(spark, base_dir, "ticks"), read_table(spark, base_dir, "instruments")
    )


def tick_lateness_audit_of(ticks: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Label every tick ``on_time`` or ``dropped`` for epoch-aligned windows, no disorder allowed."""
    marked = prior_max(ticks, "seq", "ts_ms", out_col="prior_max_ts_ms")
    end = (F.floor(F.col("ts_ms") / F.lit(window_ms)).cast("long") + 1) * F.lit(window_ms)
    prior = F.col("prior_max_ts_ms")
    return marked.select(
        "seq", "stock_id", "ts_ms", "prior_max_ts_ms",
        end.alias("window_end_ms"),
        F.when(prior.isNull() | (prior < end), "on_time").otherwise("dropped").alias("status"),
        F.when(prior > F.col("ts_ms"), prior - F.col("ts_ms")).otherwise(F.lit(0)).cast("long")
        .alias("lag_ms"),
    )


def tick_lateness_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tick_lateness_audit_of(read_table(spark, base_dir, "ticks"))


def tick_cleanse_of(ticks: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ticks into a clean table and a quarantine with one reason per removed tick.

    Reasons, checked in order: ``null_price``, ``unknown_instrument``,
    ``repeat`` (an earlier arrival has the same stock, time and price).  The
    clean table is one aggregate -- the first arrival of every distinct
    (stock, time, price) -- so a burst of copies is combined map-side.
    """
    listed = instruments.select(F.col("stock_id").alias("listed_id")).distinct()
    tagged = ticks.join(listed, ticks["stock_id"] == listed["listed_id"], "left")
    known = tagged.where(F.col("price").isNotNull() & F.col("listed_id").isNotNull())
    clean = known.groupBy("stock_id", "ts_ms", "price").agg(F.min("seq").alias("seq"))
    clean = clean.select("seq", "stock_id", "ts_ms", "price")

    first_seq = clean.select(F.col("seq").alias("first_seq"))
    reason = (
        F.when(F.col("price").isNull(), "null_price")
        .when(F.col("listed_id").isNull(), "unknown_instrument")
        .otherwise("repeat")
    )
    removed = (
        tagged.join(first_seq, tagged["seq"] == first_seq["first_seq"], "left_anti")
        .select("seq", "stock_id", "ts_ms", "price", reason.alias("reason"))
    )
    return clean, removed


def tick_cleanse(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    clean, _ = tick_cleanse_of(
        read_table(spark, base_dir, "ticks"), read_table(spark, base_dir, "instruments")
    )
    return clean


def tick_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks removed by the cleanse, each with its reason."""
    use_utc(spark)
    _, removed = tick_cleanse_of(
        read_table(spark, base_dir, "ticks"), read_table(spark, base_dir, "instruments")
    )
    return removed


def record_highs_of(
    df: DataFrame, key: str, value: str, order_col: str = "seq", floor: float | None = 0
) -> DataFrame:
    """Rows whose ``value`` strictly beats every earlier value of their key (and ``floor``).

    Rows with a null value are skipped.  Keyed running maximum over the
    segmented scan, so one busy key does not serialise the job.
    """
    valued = df.where(F.col(value).isNotNull())
    marked = prior_max(valued, order_col, value, out_col="__best", keys=[key])
    best = F.col("__best") if floor is None else F.greatest(F.col("__best"), F.lit(floor))
    beats = best.isNull() | (F.col(value) > best)
    return marked.where(beats).drop("__best")


def record_high_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticks that set a new high for their instrument (best starts at 0)."""
    use_utc(spark)
    ticks = read_table(spark, base_dir, "ticks")
    return record_highs_of(ticks, "stock_id", "price").select("seq", "stock_id", "ts_ms", "price")


def running_price_level_of(moves: DataFrame, instruments: DataFrame) -> DataFrame:
    """Start price plus all changes so far per instrument, in ``move_id`` order.

    Changes are summed as exact decimals, so the level does not depend on how
    the running sum is split across tasks.
    """
    summed = running(
        moves, "move_id",
        [Agg("__moved", "sum", exact_decimal(F.col("change")))],
        keys=["stock_id"],
    )
    start = instruments.select(F.col("stock_id").alias("listed_id"), "start_price")
    joined = summed.join(start, summed["stock_id"] == start["listed_id"], "left")
    level = exact_decimal(F.col("start_price")) + F.coalesce(F.col("__moved"), F.lit(0))
    return joined.select("move_id", "stock_id", "ts_ms", level.cast("double").alias("level"))


def running_price_level(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return running_price_level_of(
        read_table(spark, base_dir, "price_moves"), read_table(spark, base_dir, "instruments")
    )


# Jobs of this module that take (spark, table folder).
JOBS = (
    "ohlc_candles_to_database",
    "multi_interval_candles",
    "ohlc_candle_upsert",
    "daily_instrument_summary",
    "tick_lateness_audit",
    "tick_cleanse",
    "tick_quarantine",
    "record_high_prices",
    "running_price_level",
)
