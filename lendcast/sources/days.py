"""The day mirror: raw records stored as Parquet in one folder per day.

Days are written with dynamic partition overwrite, so rewriting a set of
days replaces exactly those folders and leaves every other day untouched; a
rerun after a crash rewrites the unfinished days instead of appending to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "event_date"


def with_day(df: DataFrame, ts: str) -> DataFrame:
    """Add the calendar day of a timestamp column (null times get no day)."""
    return df.withColumn(DAY, F.to_date(ts))


MONTH = "event_month"


def write_days(df: DataFrame, path: str, by: str = "day", max_records_per_file: int = 1_000_000,
               replace_present_only: bool = True) -> None:
    """Write rows into one folder per day (``by='day'``) or per month, replacing only those present.

    Rows are clustered by folder before the write, so a folder gets few files;
    a folder too large for one task is split over several. Month folders hold their rows sorted by day, so
    Parquet statistics still let a day filter skip row groups; they suit
    histories with few records per day. ``replace_present_only=False`` is
    for a new store: it skips the staging that per-folder replacement needs.
    """
    if by == "day":
        parts, data = [DAY], df.hint("rebalance", F.col(DAY))
    else:
        data = df.withColumn(MONTH, F.trunc(DAY, "month"))
        parts, data = [MONTH], data.hint("rebalance", F.col(MONTH)).sortWithinPartitions(MONTH, DAY)
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if replace_present_only else "static")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*parts)
        .parquet(path)
    )


def write_day(df: DataFrame, path: str, day: str) -> None:
    """Replace the folder of one day; without rows the day stays stored as empty."""
    df.drop(DAY).write.mode("overwrite").parquet(f"{path}/{DAY}={day}")


def read_days(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read stored days in ``[start, end]`` (both included); other folders are pruned unread."""
    df = spark.read.parquet(path)
    by_month = MONTH in df.columns
    if start is not None:
        df = df.where(F.col(DAY) >= F.lit(start).cast("date"))
        if by_month:
            df = df.where(F.col(MONTH) >= F.trunc(F.lit(start).cast("date"), "month"))
    if end is not None:
        df = df.where(F.col(DAY) <= F.lit(end).cast("date"))
        if by_month:
            df = df.where(F.col(MONTH) <= F.lit(end).cast("date"))
    return df.drop(MONTH) if by_month else df
