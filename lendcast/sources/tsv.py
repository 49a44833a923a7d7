"""Headerless tab-separated text for bulk loading.

Writer and reader share one set of options so every value survives the round
trip: tabs, quotes, backslashes and newlines are quoted and escaped, edge
spaces are kept, empty text stays empty, and null is written as a token
(``None`` by default). A text value equal to the token reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Values may hold line ends, so a file is read by one task, however large it is.
RECORDS_PER_FILE = 250_000


def tsv_options(null_token: str = "None") -> dict[str, str]:
    """Options used on both sides of the round trip."""
    return {
        "sep": "\t",
        "lineSep": "\n",
        "header": "false",
        "nullValue": null_token,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    }


def write_tsv(df: DataFrame, path: str, null_token: str = "None") -> None:
    """Write rows as tab-separated text files (many files; multi-line values stay quoted)."""
    df.write.mode("errorifexists").options(**tsv_options(null_token)) \
        .option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType, null_token: str = "None") -> DataFrame:
    """Read tab-separated text written by ``write_tsv`` with an explicit schema."""
    return (
        spark.read.options(**tsv_options(null_token))
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
