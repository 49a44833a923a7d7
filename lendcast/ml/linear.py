"""Linear demand models on one-hot item type and collection.

Ridge regression is fitted from sufficient statistics: one Spark aggregation
reduces the training rows to counts and label sums per (type, collection)
pair, which is all the normal equations of a one-hot design need. Only that
pair table -- bounded by the number of distinct code pairs, never by the
number of rows -- reaches the driver, where a small linear system is solved
exactly.

A fitted model is a weights table (feature, weight) with an ``intercept``
row. Scoring joins each row's features to it, so it stays a distributed
hash join however many rows are scored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.ml.encoding import CATEGORICALS

INTERCEPT = "intercept"
# Upper bound on distinct (type, collection) pairs gathered for a fit.
MAX_PAIRS = 200_000


def pair_statistics(rows: DataFrame, cols: list[str] = CATEGORICALS, label: str = "label",
                    by: list[str] | None = None) -> list:
    """Per (by..., type, collection): row count and label sum, gathered to the driver."""
    by = by or []
    stats = rows.groupBy(*by, *cols).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_sy"),
        F.sum(F.col(label).cast("double") ** 2).alias("_syy"))
    collected = stats.limit(MAX_PAIRS + 1).collect()
    if len(collected) > MAX_PAIRS:
        raise ValueError("too many distinct category pairs for a one-hot fit")
    return collected


def solve_ridge(stats: list, alpha: float, cols: list[str] = CATEGORICALS,
                vocab: dict[str, list[str]] | None = None) -> dict[str, float]:
    """Exact ridge weights from pair statistics.

    Minimises mean((y - b - w.x)^2) / 2 + alpha / 2 * |w|^2 with an
    unpenalised intercept b. The vocabulary defaults to the non-null values
    present in ``stats``.
    """
    if vocab is None:
        vocab = {c: sorted({r[c] for r in stats if r[c] is not None}) for c in cols}
    names = [f"{c}={v}" for c in cols for v in vocab[c]]
    index = {(c, v): i for i, (c, v) in enumerate((c, v) for c in cols for v in vocab[c])}
    p = len(names)
    gram = np.zeros((p + 1, p + 1))
    rhs = np.zeros(p + 1)
    n = 0.0
    for r in stats:
        active = [index[(c, r[c])] for c in cols if (c, r[c]) in index] + [p]
        cnt, sy = float(r["_n"]), float(r["_sy"])
        n += cnt
        for i in active:
            rhs[i] += sy
            for j in active:
                gram[i, j] += cnt
    if n == 0:
        return {INTERCEPT: float("nan"), **{k: 0.0 for k in names}}
    system = gram / n
    system[:p, :p] += alpha * np.eye(p)
    solution = np.linalg.lstsq(system, rhs / n, rcond=None)[0] if p else rhs / n
    weights = {name: float(solution[i]) for i, name in enumerate(names)}
    weights[INTERCEPT] = float(solution[p])
    return weights


def weights_frame(spark: SparkSession, weights: dict[str, float]) -> DataFrame:
    """A model's weights as a (feature, weight) DataFrame."""
    return spark.createDataFrame(sorted(weights.items()), "feature string, weight double")


def fit_ridge(rows: DataFrame, alpha: float = 1e-4, cols: list[str] = CATEGORICALS) -> DataFrame:
    """Fit ridge on ``rows`` (categoricals and ``label``) and return its weights table."""
    return weights_frame(rows.sparkSession, solve_ridge(pair_statistics(rows, cols), alpha, cols))


def score(rows: DataFrame, weights: DataFrame, keep: list[str] | None = None, cols: list[str] = CATEGORICALS,
          out: str = "prediction") -> DataFrame:
    """Predict intercept plus the weights of each row's exact type and collection (unseen or null add 0).

    Each categorical is left-joined on its feature name to the weights table,
    which holds one row per vocabulary entry (bounded by the fit's guard), so
    it is broadcast. Rows keep all their columns (or ``keep``) whatever nulls
    they hold.
    """
    intercept = weights.where(F.col("feature") == INTERCEPT).select("weight").scalar()
    scored = rows
    terms = []
    for i, c in enumerate(cols):
        side = weights.select(F.col("feature").alias(f"_f{i}"), F.col("weight").alias(f"_w{i}"))
        scored = scored.join(F.broadcast(side), F.concat(F.lit(f"{c}="), scored[c]) == side[f"_f{i}"], "left")
        terms.append(F.coalesce(F.col(f"_w{i}"), F.lit(0.0)))
    base = keep if keep is not None else rows.columns
    return scored.select(*base, sum(terms, F.lit(0.0)).__add__(intercept).alias(out))


def r2(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, and R^2 = 1 - SSE / SST (null when rows are absent or labels all equal)."""
    y = F.col(label).cast("double")
    mean_y = pred.agg(F.avg(y)).scalar()
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - F.col(prediction)) ** 2).alias("_sse"),
        F.sum((y - mean_y) ** 2).alias("_sst"),
    )
    return agg.select("n", F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))
