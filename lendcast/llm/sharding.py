"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to N-1 in a stated order. A keyed permutation of those
numbers then places each row: position p goes to shard ``p % n_shards`` at slot
``p // n_shards``. The permutation is a Feistel network, so a row's place can be
computed from its number alone, and the same seed gives the same shuffle on any
cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendcast.session import reuse

# monotonically_increasing_id holds the partition above this bit, the row's place in it below.
PARTITION_BIT = 33
ROUNDS = 6
# A walk this long is certain to end for N up to its square; beyond, it fails with a chance below 1e-100.
LONGEST_WALK = 64


def numbered(rows: DataFrame, order_by: list[str], name: str = "row_number") -> DataFrame:
    """Add each row's number, from 0, in the order of ``order_by`` (nulls first).

    A distributed sort places the rows; one count per partition turns places
    into global numbers, so no task sees more than its own range. Rows equal in
    ``order_by`` get consecutive numbers in any order.
    """
    placed = reuse(rows.orderBy(*order_by).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", PARTITION_BIT)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(before), "_part")  # one row per partition
        .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << PARTITION_BIT) - 1))
        .drop("_part", "_at", "_before")
    )


def _network(x: Column, rows: int, cols: int, seed: int) -> Column:
    """One pass of the Feistel network, a bijection of 0 .. rows * cols - 1."""
    left, right = F.floor(x / cols), F.pmod(x, F.lit(cols))
    for i in range(ROUNDS):
        if i % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), left), F.lit(cols)), F.lit(cols))
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(i), right), F.lit(rows)), F.lit(rows))
    return left * cols + right


def permuted(number: Column, n: int, seed: int) -> Column:
    """The place of ``number`` in a keyed permutation of 0 .. n-1.

    The network permutes a slightly larger range. A result outside 0 .. n-1 is
    passed through it again until it falls inside (cycle walking), which keeps
    the whole a bijection.
    """
    cols = max(1, math.isqrt(max(0, n - 1)) + 1)
    rows = max(1, -(-n // cols))
    first = _network(number.cast("long"), rows, cols, seed)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(LONGEST_WALK)), first,
        lambda at, _: F.when(at < n, at).otherwise(_network(at, rows, cols, seed)))
    return F.when(first < n, first).otherwise(walked)


def into_shards(rows: DataFrame, n_shards: int, order_by: list[str], seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard).

    Shards differ by one row at most. Any column may be null. Repeated rows each
    get a place of their own. An empty table stays empty. ``order_by`` should
    tell unequal rows apart, or their places depend on how the table is read.
    """
    named = numbered(rows, order_by, "_number")
    n = named.count()
    place = permuted(F.col("_number"), n, seed)
    return (
        named.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(n_shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / n_shards).cast("long"))
        .drop("_number", "_place")
    )
