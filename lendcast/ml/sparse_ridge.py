"""Ridge regression on sparse features, for several penalties and folds at once.

Each system minimises mean((y - b - w.x)^2) / 2 + sum(penalty * w^2) / 2 over its rows, with an
intercept b that is free. Conjugate gradients need only products with the feature matrix,
which tasks compute on their rows, so no square matrix is ever built. All systems advance in the
same pass. The weights of the features must fit in the driver and in each task.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendcast.session import reuse

WEIGHTS_AT_ONCE = 4_000_000  # numbers that travel to and from a task in one pass
SLICES = 4  # tasks that add up a pass's results
TOLERANCE = 1e-11
ALL_ROWS = -1


class System(NamedTuple):
    """A penalty per kind of feature, and the fold that is left out (ALL_ROWS: none)."""

    penalties: dict[str, float]
    left_out: int = ALL_ROWS


class Block:
    """Some rows of the feature matrix, by row and by column."""

    def __init__(self, label: np.ndarray, fold: np.ndarray, size: np.ndarray, column: np.ndarray, value: np.ndarray):
        self.label, self.fold, self.column, self.value = label, fold, column, value
        self.held = np.flatnonzero(size)
        self.starts = (np.cumsum(size) - size)[self.held]
        order = np.argsort(column, kind="stable")
        self.row, self.by_column = np.repeat(np.arange(len(size)), size)[order], value[order]
        self.columns, self.column_starts = np.unique(column[order], return_index=True)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Rows times weights; the last weight is the intercept."""
        out = np.tile(weights[-1], (len(self.label), 1))
        if len(self.held):
            out[self.held] += np.add.reduceat(weights[self.column] * self.value[:, None], self.starts)
        return out

    def back(self, rows: np.ndarray, n: int, power: int = 1) -> np.ndarray:
        """Transposed matrix, each value to a power, times one number per row."""
        out = np.zeros((n, rows.shape[1]))
        if len(self.columns):
            out[self.columns] = np.add.reduceat(rows[self.row] * self.by_column[:, None] ** power, self.column_starts)
        out[-1] = rows.sum(axis=0)
        return out

    def used(self, left_out: np.ndarray) -> np.ndarray:
        return (self.fold[:, None] != left_out).astype(float)


class Design:
    """The feature matrix of ``rows`` (key, label, fold) and ``features`` (key, kind, feature, feature_value)."""

    def __init__(self, rows: DataFrame, features: DataFrame, key: str):
        # One row per feature, as many as there are weights in the driver.
        self.names = reuse(features.select("kind", "feature").distinct().withColumn(
            "place", F.row_number().over(Window.orderBy("feature")) - 1))
        self.kinds = {kind: np.array([r.place for r in self.names.where(F.col("kind") == kind).select("place").collect()], int)
                      for kind in [r.kind for r in self.names.select("kind").distinct().collect()]}
        self.n = sum(map(len, self.kinds.values())) + 1
        entries = features.join(self.names.select("feature", "place"), "feature").groupBy(key).agg(
            F.collect_list(F.struct("place", "feature_value")).alias("entries"))
        packed = rows.select(key, F.col("label").cast("double").alias("label"), F.col("fold").cast("long").alias("fold")) \
            .join(entries, key, "left").select("label", "fold", F.coalesce(F.col("entries.place"), F.array()).alias("places"),
                                               F.coalesce(F.col("entries.feature_value"), F.array()).alias("values"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places, values = batch.column("places"), batch.column("values")
                block = Block(batch.column("label").to_numpy(), batch.column("fold").to_numpy(), places.value_lengths().to_numpy(),
                              places.flatten().to_numpy(zero_copy_only=False), values.flatten().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])

        stored = reuse(packed.mapInArrow(pack, "block binary"))
        self.blocks: RDD = stored.rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)

    def _summed(self, of: Callable[[Block], np.ndarray]) -> np.ndarray:
        """The sum over all blocks. Tasks add up one slice each, so the driver gets every number once."""
        def slices(blocks: Iterator[Block]) -> Iterator[tuple[int, np.ndarray]]:
            total = None
            for block in blocks:
                total = of(block) if total is None else total + of(block)
            if total is not None:
                yield from enumerate(np.array_split(total, SLICES))

        summed = self.blocks.mapPartitions(slices).reduceByKey(operator.add, SLICES).collect()
        return np.concatenate([part for _, part in sorted(summed, key=operator.itemgetter(0))])

    def _penalties(self, systems: list[System]) -> np.ndarray:
        out = np.zeros((self.n, len(systems)))
        for j, system in enumerate(systems):
            for kind, places in self.kinds.items():
                out[places, j] = system.penalties[kind]
        return out

    def solve(self, systems: list[System]) -> tuple[np.ndarray, np.ndarray]:
        """Weights (one column per system, intercept last) and squared error on the rows left out."""
        step = max(1, WEIGHTS_AT_ONCE // self.n)
        parts = [self._solve(systems[i:i + step]) for i in range(0, len(systems), step)]
        return np.concatenate([w for w, _ in parts], axis=1), np.concatenate([e for _, e in parts])

    def _solve(self, systems: list[System]) -> tuple[np.ndarray, np.ndarray]:
        n, penalty, left_out = self.n, self._penalties(systems), np.array([s.left_out for s in systems])
        start = self._summed(lambda b: np.stack([b.back(b.used(left_out) * b.label[:, None], n), b.back(b.used(left_out), n, 2)]))
        rows = np.maximum(start[1][-1], 1)
        residual, scale = start[0] / rows, start[1] / rows + penalty
        scale = np.where(scale > 0, scale, 1.0)
        weights = np.zeros_like(residual)
        enough = TOLERANCE ** 2 * np.maximum((residual ** 2 / scale).sum(axis=0), 1e-300)
        direction = residual / scale
        size = (residual * direction).sum(axis=0)
        while (size > enough).any():
            # Solved systems take no further part, so passes get smaller.
            active = np.flatnonzero(size > enough)
            sent = self.blocks.context.broadcast((direction[:, active], left_out[active]))
            image = self._summed(lambda b: b.back(b.used(sent.value[1]) * b.times(sent.value[0]), n)) / rows[active] \
                + penalty[:, active] * direction[:, active]
            sent.destroy()
            curve = (direction[:, active] * image).sum(axis=0)
            move = np.divide(size[active], curve, out=np.zeros_like(curve), where=curve > 0)
            weights[:, active] += move * direction[:, active]
            residual[:, active] -= move * image
            before = size[active]
            size[active] = np.where(curve > 0, (residual[:, active] ** 2 / scale[:, active]).sum(axis=0), 0.0)
            direction[:, active] = residual[:, active] / scale[:, active] + direction[:, active] * (size[active] / before)
        error = self._summed(lambda b: ((1 - b.used(left_out)) * (b.label[:, None] - b.times(weights)) ** 2).sum(axis=0))
        return weights, error

    def named(self, weights: np.ndarray) -> DataFrame:
        """(feature, weight) of one system's weights without the intercept."""
        spark = self.names.sparkSession
        table = spark.createDataFrame(pa.table({"place": np.arange(self.n - 1), "weight": weights[:-1]}))
        return self.names.join(table, "place").select("feature", "weight")
