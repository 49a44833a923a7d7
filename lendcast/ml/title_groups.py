"""Groups of titles that share traits, by k-means on sparse 0/1 vectors scaled to length 1.

Everything that grows with the data stays in tables: vectors are arrays of traits, and a
group's centre is one row per trait that any member has. Titles with the same traits are
one vector with a weight. Starting vectors are drawn in a few rounds, each with a chance in
proportion to the squared distance from those drawn before (k-means||, Bahmani et al., 2012).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcast.session import reuse

FAR = 1e9


def _drawn(vectors: DataFrame, k: int, rounds: int, seed: int) -> list[list[str]]:
    """Traits of ``k`` different starting vectors, or of all if there are fewer."""
    chosen: list[list[str]] = []
    # An exponential draw over its weight: the least ones are a weighted sample without replacement.
    draw = -F.log((F.pmod(F.xxhash64(F.lit(seed), "vector"), F.lit(1 << 30)) + 0.5) / (1 << 30))
    for left in range(rounds, 0, -1):
        distance = F.least(*[2 - 2 * _likeness(traits) for traits in chosen], F.lit(2.0)) if chosen else F.lit(2.0)
        # The first round draws a single vector; the others share the rest.
        size = 1 if left == rounds else -(-(k - len(chosen)) // left)
        far = vectors.withColumn("distance", distance).where("distance > 1e-9")
        chosen += [row.traits for row in far.orderBy(draw / (F.col("weight") * F.col("distance")), "vector").limit(size).collect()]
    return chosen


def _likeness(traits: list[str]) -> Column:
    """Cosine of a vector and the one with ``traits``."""
    return F.size(F.array_intersect("traits", F.array(*map(F.lit, traits)))) / F.sqrt(F.size("traits") * F.lit(float(len(traits))))


def _first_least(distances: list[Column]) -> Column:
    return F.array_position(F.array(*distances), F.array_min(F.array(*distances))).cast("int") - 1


def _centres(members: DataFrame, k: int) -> tuple[DataFrame, list[float | None]]:
    """Each trait's part in the mean vector of every group, and the squared length of the means (None: no member)."""
    sizes = dict(members.groupBy("category").agg(F.sum("weight")).collect())
    part = F.col("weight") / F.sqrt(F.size("traits"))
    sums = members.select("category", F.explode("traits").alias("trait"), part.alias("part")).groupBy("trait").agg(
        *[(F.sum(F.when(F.col("category") == j, F.col("part")).otherwise(0.0)) / sizes.get(j, 1)).alias(f"c{j}") for j in range(k)])
    sums = reuse(sums)
    squares = sums.agg(*[F.sum(F.col(f"c{j}") * F.col(f"c{j}")) for j in range(k)]).first()
    return sums, [squares[j] if j in sizes else None for j in range(k)]


def grouped(titles: DataFrame, k: int = 20, key: str = "item_bibnum", most_misplaced: float = 0.005,
            rounds: int = 5, seed: int = 42) -> DataFrame:
    """(key, category from 0 to k - 1) for ``titles`` (key, traits: array of different strings).

    Groups are improved until at most ``most_misplaced`` of the titles lie nearer to the mean
    of another group than to that of their own. Titles without traits are left out. With ``k`` or more
    different vectors no group is empty; with fewer, each vector is a group.
    """
    titles = titles.where(F.size("traits") > 0).select(key, F.array_sort("traits").alias("traits"))
    titles = reuse(titles.withColumn("vector", F.md5(F.to_json(F.struct("traits")))))
    vectors = reuse(titles.groupBy("vector").agg(F.count(F.lit(1)).alias("weight"), F.first("traits").alias("traits")))
    starts = _drawn(vectors, k, rounds, seed)
    if not starts:
        return titles.select(key, F.lit(0).alias("category"))
    members = reuse(vectors.withColumn("category", _first_least([2 - 2 * _likeness(traits) for traits in starts])))
    total = members.agg(F.sum("weight")).first()[0]
    while True:
        centres, squares = _centres(members, len(starts))
        entries = members.select("vector", "weight", "category", F.explode("traits").alias("trait"), F.size("traits").alias("n"))
        dots = entries.join(centres, "trait").groupBy("vector").agg(
            F.first("weight").alias("weight"), F.first("category").alias("category"), F.collect_list("trait").alias("traits"),
            *[(F.sum(f"c{j}") / F.sqrt(F.first("n"))).alias(f"d{j}") for j in range(len(starts))])
        distances = [F.lit(FAR) if s is None else 1 + s - 2 * F.col(f"d{j}") for j, s in enumerate(squares)]
        own = F.get(F.array(*distances), F.col("category"))
        nearest = F.when(own <= F.array_min(F.array(*distances)) + 1e-12, F.col("category")).otherwise(_first_least(distances))
        found = reuse(dots.select("vector", "weight", "traits", "category", nearest.alias("nearest"), own.alias("distance")))
        misplaced = found.where("category != nearest").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
        empty = [j for j, s in enumerate(squares) if s is None]
        if misplaced <= most_misplaced * total and not empty:
            return titles.join(members.select("vector", "category"), "vector").select(key, "category")
        moved = found.select("vector", "weight", "traits", F.col("nearest").alias("category"), "distance")
        members = reuse(_refilled(moved, len(starts)).select("vector", "weight", "traits", "category"))


def _refilled(members: DataFrame, k: int) -> DataFrame:
    """Give each empty group the vector farthest from its centre, one from each of the groups that have several."""
    sizes = dict(members.groupBy("category").count().collect())
    empty = [j for j in range(k) if j not in sizes]
    if not empty:
        return members
    several = members.where(F.col("category").isin([j for j, n in sizes.items() if n > 1]))
    farthest = several.groupBy("category").agg(F.max(F.struct("distance", "vector")).alias("far")).select("far.*") \
        .orderBy(F.desc("distance"), "vector").limit(len(empty)).collect()
    category = F.col("category")
    for j, row in zip(empty, farthest):
        category = F.when(F.col("vector") == row.vector, j).otherwise(category)
    return members.withColumn("category", category)
