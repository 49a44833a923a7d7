"""Mirror coverage: which days of history are stored, which are missing, and audits.

The day index is a small table (one row per day), so joins against it are
calendar-sized. The object listing is parsed with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A complete day folder: 24 data parts and two metadata files.
PARTS_PER_DAY = 24
DAY_OBJECTS = [f"part.{i}.parquet" for i in range(PARTS_PER_DAY)] + ["_metadata", "_common_metadata"]

_DAY_PREFIX = r"^([1-9][0-9]{0,3})/([1-9][0-9]?)/([1-9][0-9]?)/"


def coverage(spine: DataFrame, index: DataFrame) -> DataFrame:
    """Each spine day with ``mirrored`` from the index (absent days are not mirrored)."""
    marked = index.where(F.col("mirrored")).select("event_date", F.lit(True).alias("_m"))
    return spine.join(marked, "event_date", "left").select(
        "event_date", F.coalesce("_m", F.lit(False)).alias("mirrored"))


def missing_days(spine: DataFrame, index: DataFrame, limit: int | None = None) -> DataFrame:
    """Unmirrored spine days, oldest first, numbered from 1; only the first ``limit`` if positive."""
    gaps = spine.join(index.where(F.col("mirrored")).select("event_date"), "event_date", "left_anti")
    # The queue is at most one row per calendar day, so one ordered window suffices.
    ranked = gaps.withColumn("queue_position", F.row_number().over(Window.orderBy("event_date")).cast("bigint"))
    if limit is not None and limit > 0:
        ranked = ranked.where(F.col("queue_position") <= limit)
    return ranked


def coverage_summary(cov: DataFrame) -> DataFrame:
    """One row: days, mirrored days, gaps, percent complete, last mirrored day, up to date."""
    return cov.agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("mirrored").alias("mirrored_days"),
        F.count_if(~F.col("mirrored")).alias("gaps"),
        F.max(F.when(F.col("mirrored"), F.col("event_date"))).alias("last_mirrored"),
    ).select(
        "days", "mirrored_days", "gaps",
        F.try_divide(F.col("mirrored_days") * 100.0, F.col("days")).cast("double").alias("percent_complete"),
        "last_mirrored",
        (F.col("gaps") == 0).alias("up_to_date"),
    )


def day_of_key(key: Column) -> Column:
    """The day an object key's unpadded ``YEAR/MONTH/DAY/`` prefix names, or null."""
    def part(i: int) -> Column:
        return F.regexp_extract(key, _DAY_PREFIX, i).try_cast("int")

    made = F.try_make_timestamp_ntz(years=part(1), months=part(2), days=part(3),
                                    hours=F.lit(0), mins=F.lit(0), secs=F.lit(0))
    return F.when(key.rlike(_DAY_PREFIX), F.to_date(made))


def parse_listing(objects: DataFrame) -> DataFrame:
    """Object listing with ``event_date`` (null outside day folders) and ``is_part``.

    ``is_part`` names which of the 26 objects of a complete write a key is,
    when it lies directly in its day folder.
    """
    day = day_of_key(F.col("object_key"))
    name = F.regexp_replace("object_key", _DAY_PREFIX, "")
    return objects.select(
        "object_key", "size_bytes", day.alias("event_date"),
        F.when(day.isNotNull() & name.isin(*DAY_OBJECTS), name).alias("is_part"),
    )


def objects_per_day(listing: DataFrame) -> DataFrame:
    """Per day with objects: object count and whether the folder holds a complete write."""
    return listing.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_objects"),
        (F.count_distinct("is_part") == len(DAY_OBJECTS)).alias("complete"),
    )


def storage_by_month(listing: DataFrame) -> DataFrame:
    """Objects, bytes and complete days per month; keys outside any day on a null-month row."""
    per_day = listing.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("size_bytes").alias("_b"),
        (F.count_distinct("is_part") == len(DAY_OBJECTS)).alias("_c"),
    )
    months = per_day.groupBy(F.trunc("event_date", "month").alias("month_start")).agg(
        F.sum("_n").alias("n_objects"), F.sum("_b").alias("total_bytes"),
        F.count_if("_c").alias("complete_days"),
    )
    loose = listing.where(F.col("event_date").isNull()).agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("total_bytes"),
    ).where(F.col("n_objects") > 0).select(
        F.lit(None).cast("date").alias("month_start"), "n_objects", "total_bytes",
        F.lit(0).cast("bigint").alias("complete_days"))
    return months.unionByName(loose)


def audit(spine: DataFrame, index: DataFrame, per_day_objects: DataFrame, records_per_day: DataFrame) -> DataFrame:
    """Per spine day: index flag, stored objects, completeness, feed records and the first issue."""
    flagged = index.where(F.col("mirrored")).select("event_date", F.lit(True).alias("_f"))
    joined = (
        spine.join(flagged, "event_date", "left")
        .join(per_day_objects, "event_date", "left")
        .join(records_per_day, "event_date", "left")
    )
    flag = F.coalesce("_f", F.lit(False))
    complete = F.coalesce("complete", F.lit(False))
    n_records = F.coalesce("n_records", F.lit(0))
    issue = (
        F.when(flag & ~complete, "flag_without_files")
        .when(complete & ~flag, "files_without_flag")
        .when(~complete & (n_records > 0), "records_not_stored")
    )
    return joined.select(
        "event_date", flag.alias("flagged"), F.coalesce("n_objects", F.lit(0)).alias("n_objects"),
        complete.alias("complete"), n_records.cast("bigint").alias("n_records"), issue.alias("issue"),
    )
