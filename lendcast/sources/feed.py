"""The raw checkout feed: an explicit all-text schema and a stable table order.

Records are read exactly as delivered. Their position in the table (file
name, then row index within the file) is kept as ``_src``/``_file``/``_row``
so that "the last record of an id wins" is decided the same way however
Spark splits the files into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten fields of a feed record, in delivery order.
RAW_COLUMNS = [
    "id", "checkoutyear", "bibnumber", "itembarcode", "itemtype",
    "collection", "callnumber", "itemtitle", "subjects", "checkoutdatetime",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns that carry the table order.
ORDER_COLUMNS = ["_src", "_file", "_row"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def with_table_order(df: DataFrame, source_rank: int = 0) -> DataFrame:
    """Attach the table order of each row of a file-based Parquet scan.

    ``source_rank`` orders whole deliveries: a later delivery gets a higher rank.
    """
    return df.select(
        *df.columns,
        F.lit(source_rank).alias("_src"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def read_feed(spark: SparkSession, path: str, source_rank: int = 0) -> DataFrame:
    """Read raw feed records with the explicit all-text schema and their table order."""
    return with_table_order(spark.read.schema(RAW_SCHEMA).parquet(path), source_rank)


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON feed records as text; numbers in quotes stay readable.

    JSON files carry no row index, so their order is file name then read position.
    """
    df = spark.read.schema(RAW_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return df.select(
        *RAW_COLUMNS,
        F.lit(0).alias("_src"),
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
    )


def checkout_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main delivery of raw records."""
    return read_feed(spark, table_path(data_dir, "checkout_feed"), 0)


def feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later delivery; its records come after every record of the main feed."""
    return read_feed(spark, table_path(data_dir, "feed_updates"), 1)
