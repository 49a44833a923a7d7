"""Keeping the day mirror up to date: backfill gaps, refetch a day, load mirrored days.

State lives in files on the shared file system: the day folders and a
versioned day index (``sources.tables``). Data is always written before the
index marks it, so a crash leaves a gap that the next run rewrites in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendcast.functions.parse import checkout_time, key_id, time_text_range
from lendcast.operators.checkouts import EVENT_COLUMNS, RENAMES, table_rule, typed_records
from lendcast.operators.coverage import missing_days
from lendcast.session import reuse
from lendcast.sources.days import DAY, read_days, with_day, write_day, write_days
from lendcast.sources.feed import RAW_COLUMNS
from lendcast.sources.tables import exists, materialize, publish_version, read_versioned


def current_index(spark: SparkSession, index_root: str, seed: DataFrame | None = None) -> DataFrame:
    """The current day index, or ``seed`` when none has been published yet."""
    current = read_versioned(spark, index_root)
    if current is not None:
        return current
    if seed is None:
        return spark.createDataFrame([], "event_date date, mirrored boolean")
    return seed.select("event_date", "mirrored")


def mark_mirrored(index: DataFrame, days: DataFrame, index_root: str) -> DataFrame:
    """Publish a new index version in which ``days`` are marked mirrored."""
    marked = days.select(DAY, F.lit(True).alias("mirrored"))
    kept = index.join(days.select(DAY), DAY, "left_anti").select(DAY, "mirrored")
    return publish_version(kept.unionByName(marked).coalesce(1), index_root)


def _days_of(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Typed records of days ``first`` to ``last``; the range also prunes the raw scan."""
    bounds = time_text_range("checkoutdatetime", first.isoformat(), (last + dt.timedelta(days=1)).isoformat())
    return with_day(typed_records(raw.where(bounds)), "checkoutdatetime")


def backfill(spark: SparkSession, raw: DataFrame, index: DataFrame, spine: DataFrame,
             store: str, index_root: str, work: str, limit: int | None = None) -> DataFrame:
    """Store the oldest ``limit`` unmirrored days (all if None or <= 0) and mark them mirrored.

    ``raw`` holds raw feed records. Returns (event_date, n_rows) per taken
    day, counting the records stored; days without records get 0.
    """
    taken = materialize(missing_days(spine, index, limit).select(DAY), f"{work}/taken", mode="errorifexists")
    first, last = taken.agg(F.min(DAY), F.max(DAY)).collect()[0]
    if first is None:
        return spark.createDataFrame([], f"{DAY} date, n_rows long")
    # The taken days are a subset of the calendar: a few thousand dates at most.
    records = _days_of(raw, first, last).join(F.broadcast(taken), DAY, "left_semi")
    write_days(records.select(*RAW_COLUMNS, DAY), store)
    held = read_days(spark, store) if exists(spark, store) else taken.limit(0)  # no taken day had records
    stored = held.join(F.broadcast(taken), DAY, "left_semi").groupBy(DAY).agg(F.count(F.lit(1)).alias("_n"))
    log = materialize(
        taken.join(stored, DAY, "left").select(DAY, F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_rows")),
        f"{work}/load_log", mode="errorifexists",
    )
    mark_mirrored(index, taken, index_root)
    return log


def refetch_day(spark: SparkSession, raw: DataFrame, index: DataFrame, day: str,
                store: str, index_root: str) -> DataFrame:
    """Rewrite one day's folder from the feed, mark it mirrored, and return its stored rows."""
    d = F.lit(day).cast("date")
    the_day = dt.date.fromisoformat(day)
    records = _days_of(raw, the_day, the_day).where(F.col(DAY) == d)
    write_day(records.select(*RAW_COLUMNS), store, day)
    mark_mirrored(index, spark.range(1).select(d.alias(DAY)), index_root)
    return read_days(spark, store, day, day).select(*RAW_COLUMNS)


def _store_records(raw: DataFrame, store: str, rejects: str) -> None:
    """Add records to their day folders; those without a readable time go to ``rejects``."""
    raw.where(F.col(DAY).isNotNull()).hint("rebalance", F.col(DAY)).write.mode("append") \
        .option("partitionOverwriteMode", "static").partitionBy(DAY).parquet(store)
    raw.where(F.col(DAY).isNull()).drop(DAY).write.mode("append").parquet(rejects)


def store_all(raw: DataFrame, store: str, rejects: str) -> None:
    """Start a day store with all of ``raw``, repeated records included."""
    _store_records(raw.select(*RAW_COLUMNS, F.to_date(checkout_time("checkoutdatetime")).alias(DAY)), store, rejects)


def store_delivery(delivered: DataFrame, store: str, rejects: str) -> DataFrame:
    """Add the delivered raw records that the day store does not hold yet, each to its own day.

    A record is held when a stored one equals it in every field. Only the delivery's days
    are read. Storing a delivery again adds nothing. Returns (event_date, n_delivered,
    n_added, n_stored) per delivered day; records without a readable time share the null day.
    """
    spark = delivered.sparkSession
    record = key_id(*RAW_COLUMNS).alias("_record")
    rows = reuse(delivered.select(*RAW_COLUMNS, F.to_date(checkout_time("checkoutdatetime")).alias(DAY), record))
    days = reuse(rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("n_delivered")))

    def stored() -> DataFrame:
        dated = spark.read.schema(f"{', '.join(f'{c} string' for c in RAW_COLUMNS)}, {DAY} date").parquet(store)
        # The days of a delivery are dates of the calendar: a few thousand at most.
        dated = dated.join(F.broadcast(days.select(DAY)), DAY, "left_semi")
        undated = spark.read.parquet(rejects).withColumn(DAY, F.lit(None).cast("date"))
        return dated.unionByName(undated)

    added = reuse(rows.dropDuplicates(["_record"]).join(stored().select(record), "_record", "left_anti"))
    _store_records(added.drop("_record"), store, rejects)
    count = lambda df, name: df.groupBy(F.col(DAY).alias("_day")).agg(F.count(F.lit(1)).alias(name))
    out = days
    for counts, name in ((count(added, "n_added"), "n_added"), (count(stored(), "n_stored"), "n_stored")):
        out = out.join(counts, F.col(DAY).eqNullSafe(F.col("_day")), "left").drop("_day").fillna(0, [name])
    return out


def load_since(typed_days: DataFrame, index: DataFrame, since: str, table: str, quarantine: str) -> DataFrame:
    """Load mirrored days on or after ``since`` into the checkout table.

    ``typed_days`` holds typed raw records with ``event_date`` and table
    order. For each id the last record wins; earlier copies and records that
    break the table's rules go to the quarantine with their rule. A record the table
    holds from an earlier run is replaced by the id's last one, so loading in
    steps gives the same table as loading once.
    Returns the rows loaded into the table by this and earlier runs.
    """
    days = index.where(F.col("mirrored") & (F.col(DAY) >= F.lit(since).cast("date"))).select(DAY)
    taken = typed_days.join(F.broadcast(days), DAY, "left_semi")
    shaped = taken.select(*[F.col(src).alias(dst) for src, dst in RENAMES.items()], "_src", "_file", "_row")
    w = Window.partitionBy("event_id").orderBy(F.col("_src").desc(), F.col("_file").desc(), F.col("_row").desc())
    keyed = shaped.where(F.col("event_id").isNotNull()).withColumn("_rank", F.row_number().over(w))
    judged = reuse(keyed.withColumn(
        "reason", F.when(F.col("_rank") > 1, F.lit("superseded")).otherwise(table_rule())
    ).unionByName(
        shaped.where(F.col("event_id").isNull()).withColumn("_rank", F.lit(None).cast("int"))
        .withColumn("reason", F.lit("null_id"))
    ))
    spark = typed_days.sparkSession
    accepted = judged.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    # Rejected records keep their table position, so a rerun skips those already quarantined.
    rejected = judged.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason", "_src", "_file", "_row")
    if exists(spark, quarantine):
        rejected = rejected.join(spark.read.parquet(quarantine).select("_src", "_file", "_row"),
                                 ["_src", "_file", "_row"], "left_anti")
    rejected.write.mode("append").parquet(quarantine)
    held = read_versioned(spark, table)
    if held is not None:
        accepted = accepted.unionByName(held.join(judged.select("event_id"), "event_id", "left_anti").select(*EVENT_COLUMNS))
    return publish_version(accepted, table)
