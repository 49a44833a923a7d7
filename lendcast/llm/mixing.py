"""Sampling documents so that their tokens match target shares.

A corpus has marginals: the share of tokens by source, by language, by topic.
Iterative proportional fitting (raking) finds one factor per value of each
column such that the weighted tokens meet all target marginals at once. The
product of a document's factors, scaled so that none exceeds one, is the chance
with which it is kept.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcast.session import reuse

# Stands for null and for every value that has no target of its own.
OTHER = "(other)"

# Phrases that mark a document's topic, tried in this order.
TOPIC_PHRASES = {
    "legal": ("All rights reserved", "License", "Copyright"),
    "accounts": ("password", "token", "@"),
    "tables": (" | ",),
}


def words(text: Column) -> Column:
    """Number of words between white space, the measure of a document's size; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""))


def topic(text: Column, phrases: dict[str, tuple[str, ...]] = TOPIC_PHRASES) -> Column:
    """The first topic one of whose phrases the text holds, else ``prose``."""
    found = F.coalesce(*(
        F.when(reduce(Column.__or__, (text.contains(p) for p in some)), F.lit(name))
        for name, some in phrases.items()))
    return F.coalesce(found, F.lit("prose"))


def _grouped(column: str, shares: dict[str, float]) -> Column:
    """The column's value if it has a target, else OTHER."""
    value = F.col(column).cast("string")
    return F.when(value.isin([v for v in shares if v != OTHER]), value).otherwise(F.lit(OTHER))


def _factor(column: str, factors: dict[str, float]) -> Column:
    pairs = [F.lit(x) for pair in factors.items() for x in pair]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(column)), F.lit(0.0)) if pairs else F.lit(0.0)


def flattened_shares(docs: DataFrame, column: str, amount: str, power: float = 0.8,
                     most_values: int = 1000) -> dict[str, float]:
    """Target shares between the present ones (power 1) and equal ones (power 0).

    The ``most_values`` largest values get a share each; all others and null
    share one target, so the result stays small whatever the column holds.
    """
    sizes = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("v")) \
        .agg(F.sum(amount).cast("double").alias("n")).where("n > 0")
    largest = {r.v: r.n for r in sizes.orderBy(F.desc("n"), "v").limit(most_values).collect()}
    total = docs.agg(F.sum(amount).cast("double")).first()[0] or 0.0
    rest = total - sum(largest.values())
    if rest > 0.5:
        largest[OTHER] = rest
    flat = {v: n ** power for v, n in largest.items()}
    return {v: x / sum(flat.values()) for v, x in flat.items()}


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], amount: str,
         tolerance: float = 1e-3, max_rounds: int = 50) -> dict[str, dict[str, float]]:
    """One factor per value of each target column, fitted to the target shares.

    ``cells`` has one row per combination of values. Only sums per value with a
    target come to the driver. A target value without any tokens is left out and
    the other shares of its column grow in proportion. Fitting stops when every
    marginal is within ``tolerance`` of its target.
    """
    factors = {c: dict.fromkeys(shares, 1.0) for c, shares in targets.items()}
    for _ in range(max_rounds):
        gap = 0.0
        for column, shares in targets.items():
            weight = reduce(mul, (_factor(c, f) for c, f in factors.items()), F.col(amount))
            now = {r[0]: r[1] for r in cells.groupBy(column).agg(F.sum(weight)).collect() if r[1]}
            total, reachable = sum(now.values()), sum(shares.get(v, 0) for v in now)
            for v in factors[column]:
                if v not in now:
                    factors[column][v] = 0.0
                    continue
                wanted = shares[v] / reachable
                gap = max(gap, abs(now[v] / total - wanted))
                factors[column][v] *= wanted / (now[v] / total)
        if gap < tolerance:
            break
    return factors


def mix(docs: DataFrame, targets: dict[str, dict[str, float]], amount: str, key: list[str],
        seed: int = 0) -> DataFrame:
    """Add ``keep_chance`` (double, 0 to 1) and ``kept`` (boolean) to each document.

    ``targets`` maps a column to the wanted share of each value; the key OTHER
    covers null and unlisted values, which are dropped when it is absent. The
    combination of values that is scarcest against its target is kept whole, so
    the sample is the largest that meets the targets without repeating a
    document. The draw hashes ``key``: rows equal in it are kept or dropped
    together, and a rerun draws the same. Documents of size zero have the chance
    of their group. An empty table stays empty.
    """
    names = {c: f"_group_{c}" for c in targets}
    grouped = docs.withColumns({names[c]: _grouped(c, shares) for c, shares in targets.items()})
    cells = reuse(grouped.groupBy(*names.values()).agg(F.sum(F.col(amount).cast("double")).alias("_amount"))
                  .where("_amount > 0")).coalesce(4)
    factors = rake(cells, {names[c]: shares for c, shares in targets.items()}, "_amount")
    weight = reduce(mul, (_factor(c, f) for c, f in factors.items()))
    largest = cells.agg(F.max(weight)).first()[0] or 1.0
    chance = F.least(F.lit(1.0), weight / F.lit(largest))
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return grouped.withColumn("keep_chance", chance).withColumn("kept", draw < F.col("keep_chance")) \
        .drop(*names.values())
