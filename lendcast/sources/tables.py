"""Materialised tables on a shared file system: create-if-absent, append, and versioned swaps.

Plain Parquet folders have no transactions, so every write that replaces a
table goes to a new version folder first and is then entered in the table's list
of versions, as a new file. Readers follow the last entry. Nothing is deleted or
overwritten, so a write stopped at any point leaves the old version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Record ids are hexadecimal digests, which Parquet's default codec stores in full.
COMPRESSION = "zstd"


def materialize(df: DataFrame, path: str, mode: str = "ignore", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as written.

    ``mode='ignore'`` creates the table only if it is absent; ``'append'`` adds
    rows; ``'overwrite'`` replaces it (with dynamic partition overwrite, only
    the partitions present in ``df``).
    """
    writer = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table lies at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _versions(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def _last_entry(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the last version; (0, None) when there is none."""
    try:
        rows = spark.read.schema("number long, folder string").parquet(_versions(root)).orderBy(F.desc("number")).take(1)
    except AnalysisException:
        return 0, None
    return (rows[0].number, rows[0].folder) if rows else (0, None)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the version a versioned table currently points to, or None."""
    return _last_entry(spark, root)[1]


def read_versioned(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a versioned table, or None when it has none yet."""
    version = current_version(spark, root)
    return spark.read.parquet(version) if version else None


def publish_version(df: DataFrame, root: str, partition_by: list[str] | None = None, name: str = "") -> DataFrame:
    """Write ``df`` as a new version under ``root``, then switch readers to it.

    ``name`` becomes part of the version's folder name. One writer at a time.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/v-{name}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    entry = spark.range(1).select(F.lit(_last_entry(spark, root)[0] + 1).cast("long").alias("number"), F.lit(version).alias("folder"))
    entry.coalesce(1).write.mode("append").parquet(_versions(root))
    return spark.read.parquet(version)
