"""Category vocabularies and one-hot encodings of item type and collection.

A vocabulary is learned from training rows: the distinct non-null values of
each categorical column in ascending code-point order. Values outside it
(unseen, or null) encode as all zeros, so nothing is dropped and nothing new
appears at prediction time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORICALS = ["item_type", "item_collection"]


def stacked(rows: DataFrame, cols: list[str] = CATEGORICALS, keep: list[str] | None = None) -> DataFrame:
    """Long form of the categorical values: (kept columns..., source_column, category), nulls dropped."""
    keep = keep or []
    pairs = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(c).alias("category")) for c in cols])
    return rows.select(*keep, F.inline(pairs)).where(F.col("category").isNotNull())


def vocabulary(rows: DataFrame, cols: list[str] = CATEGORICALS) -> DataFrame:
    """(source_column, category, n_titles, slot): each value's row count and 0-based position."""
    counts = stacked(rows, cols).groupBy("source_column", "category").agg(F.count(F.lit(1)).alias("n_titles"))
    # A vocabulary has one row per distinct code of a column; ordering it is a small, per-column window.
    w = Window.partitionBy("source_column").orderBy("category")
    return counts.withColumn("slot", (F.row_number().over(w) - 1).cast("bigint"))


def feature_name(source_column: F.Column, category: F.Column) -> F.Column:
    """Feature name of a category, such as ``item_type=adbk``."""
    return F.concat(source_column, F.lit("="), category)


def one_hot_long(rows: DataFrame, vocab: DataFrame, keep: list[str], cols: list[str] = CATEGORICALS) -> DataFrame:
    """One row per (row, known category): feature name and value 1.0; unknown values give no row."""
    known = vocab.select("source_column", "category")
    return (
        stacked(rows, cols, keep).join(known, ["source_column", "category"], "left_semi")
        .select(*keep, feature_name(F.col("source_column"), F.col("category")).alias("feature"),
                F.lit(1.0).alias("feature_value"))
    )


def dummy_names(categories: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(column, category, output name) per fitted category.

    Names are ``column=category``. Spark resolves column names without regard
    to case, so a category differing from an earlier one only in case (such
    as ``ADBK`` after ``adbk``) gets its slot appended: ``item_type=ADBK#3``.
    """
    seen: set[str] = set()
    out = []
    for c, values in categories.items():
        for slot, v in enumerate(values):
            name = f"{c}={v}"
            if name.lower() in seen:
                name = f"{name}#{slot}"
            seen.add(name.lower())
            out.append((c, v, name))
    return out


def dummies(rows: DataFrame, categories: dict[str, list[str]], keep: list[str]) -> DataFrame:
    """One named 0/1 integer column per fitted category (exact text match; nulls give 0)."""
    cols = [
        F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(name)
        for c, v, name in dummy_names(categories)
    ]
    return rows.select(*keep, *cols)


# Upper bound on vocabulary entries brought to the driver.
MAX_VOCABULARY = 100_000


def categories_of(vocab: DataFrame, cols: list[str] = CATEGORICALS) -> dict[str, list[str]]:
    """The fitted vocabulary as Python lists (one entry per distinct code, size-checked)."""
    rows = vocab.orderBy("source_column", "slot").select("source_column", "category").limit(MAX_VOCABULARY + 1).collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("vocabulary too large to encode as indicator columns")
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        out[r["source_column"]].append(r["category"])
    return out
