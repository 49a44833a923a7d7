"""Classes of near-identical documents by weighted MinHash over five-word shingles.

Each text is a weighted set of shingles: how often one occurs, times how rare it is
in the corpus, so that shared boilerplate counts little. Improved consistent weighted
sampling (Ioffe, 2010) draws samples that two texts share as often as their weighted
Jaccard similarity says. Texts that share a band of samples are compared exactly;
those at least 0.8 alike are linked, and linked texts form a class.

Exact copies are one text from the start. In a large bucket every text is first compared
with the most central text and one drawn by hash: copies of one original are near it,
whatever their distance to each other. If the bucket still holds several classes, its texts
are joined on their rarest shingles. Two texts that are alike enough must share one of these
(prefix filtering, Xiao et al., 2008), so no link is lost, and a text that only shares common
shingles with the others meets none of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcast.llm.word_hashes import mixed, shingles
from lendcast.session import new_work_dir, reuse

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 10, 3  # texts 0.8 alike share a band 99.9 % of the time
ALL_PAIRS_UP_TO = 12  # texts in a bucket

# Shingles are counted in so many cells. One found in over COMMON of all documents weighs less than 1.
CELLS = 1 << 19
COMMON = 0.01
LEAST_WEIGHT = 0.05

ROUNDING = 1e-4  # share of a text's weight by which sums of shingle weights may be off

_seeds = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))[:, None]


def _gamma_table(bits: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at 2**bits evenly spaced levels."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(1 << bits) + 0.5) / (1 << bits), 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


_gamma = _gamma_table(14)
_log_gamma = np.log(_gamma)


def cells(docs: DataFrame) -> np.ndarray:
    """Two rows of numbers per cell of shingles: its weight, and the logarithm of how many texts hold it.

    The weight goes from 1 (rare) down to LEAST_WEIGHT (in every document). A cell records
    the documents that hold its shingles as one bit each, drawn from the document's smallest
    shingle (Flajolet and Martin, 1985). Copies mostly share that shingle and so count once: a
    passage is common when many different texts hold it, not when one text was copied often.
    """
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(CELLS, np.int64), np.zeros(CELLS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found, _ = shingles(text or "", SHINGLE_WORDS)
                if len(found):
                    draw = int(mixed(found[:1])[0]) | 1 << 61
                    places = (found % np.uint64(CELLS)).astype(np.int64)
                    seen[places] |= draw & -draw
                    n[places] += 1
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held]), pa.array(n[held])], names=["cell", "seen", "n"])

    counted = docs.select("text").mapInArrow(of, "cell long, seen long, n long").groupBy("cell").agg(
        F.bit_or("seen").alias("seen"), F.sum("n").alias("n"))
    lowest_gap = F.bit_count(F.col("seen").bitwiseAND(F.bitwise_not(F.col("seen") + 1)))
    # CELLS rows at most, six bytes each.
    found = counted.select(F.col("cell").cast("int"), lowest_gap.cast("byte").alias("gap"),
                           F.round(4 * F.log2("n")).cast("byte").alias("often")).toArrow()
    out, place = np.zeros((2, CELLS), np.float32), found["cell"].to_numpy()
    share = np.clip(2.0 ** found["gap"].to_numpy() / 0.77351 / max(1, docs.count()), 1e-12, 1.0)
    out[0] = 1.0
    out[0, place] = np.clip(np.log(share) / np.log(COMMON), LEAST_WEIGHT, 1.0)
    out[1, place] = found["often"].to_numpy()
    return out


def rarity(docs: DataFrame) -> np.ndarray:
    """Weight of each cell of shingles."""
    return cells(docs)[0]


def weighted_shingles(text: str, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingle hashes and their weights."""
    found, times = shingles(text, SHINGLE_WORDS)
    return found, times * weights[(found % np.uint64(CELLS)).astype(np.int64)]


def bands(found: np.ndarray, weights: np.ndarray) -> list[int]:
    """One number per band; texts share it when all samples of the band agree."""
    if not len(found):
        return []
    best, sample = np.full(len(_seeds), np.inf, np.float32), np.zeros(len(_seeds), np.uint64)
    every = np.arange(len(_seeds))
    for at in range(0, len(found), 8192):
        part, logs = found[at:at + 8192], np.log(weights[at:at + 8192]).astype(np.float32)
        draws = mixed(part ^ _seeds)
        r = _gamma[(draws >> np.uint64(50)).astype(np.int32)]
        beta = (draws & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
        steps = np.floor(logs / r + beta)
        height = _log_gamma[((draws >> np.uint64(30)) & np.uint64(0x3FFF)).astype(np.int32)] - r * (steps - beta + 1)
        least = height.argmin(axis=1)
        better = height[every, least] < best
        best = np.where(better, height[every, least], best)
        sample = np.where(better, mixed(part[least] + steps[every, least].astype(np.int64).astype(np.uint64)), sample)
    joined = np.arange(BANDS, dtype=np.uint64)
    for row in sample.reshape(BANDS, ROWS).T:
        joined = mixed(joined * np.uint64(31) + row)
    return joined.astype(np.int64).tolist()


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared weight over total weight."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def rarest(text: str, weights: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The shingles of which a text must share one with any text alike enough.

    From the rarest on, with the weight of each and all that follow it, and the text's whole
    weight. A shingle that occurs several times counts as several.
    """
    found, times = shingles(text, SHINGLE_WORDS)
    cell = np.repeat((found % np.uint64(CELLS)).astype(np.int64), times)
    again = np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
    found = mixed(np.repeat(found, times) + again.astype(np.uint64))
    order = np.lexsort((found, often[cell]))
    weight = weights[cell[order]].astype(np.float64)
    rest = np.cumsum(weight[::-1])[::-1]
    total = float(weight.sum())
    kept = rest >= MIN_SIMILARITY * total * (1 - ROUNDING)
    return found[order][kept].astype(np.int64), rest[kept], total


def _banded(docs: DataFrame, sent) -> DataFrame:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bands(*weighted_shingles(x or "", sent.value[0])) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy"), pa.array(found, pa.list_(pa.int64()))],
                names=["doc_id", "copy", "bands"])

    copy = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    return docs.select("doc_id", copy.alias("copy"), "text").mapInArrow(of, "doc_id long, copy binary, bands array<long>")


def _candidates(shared: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b: all of a small bucket, and each text of a large one with two of its texts.

    ``shared`` holds (bucket, id, n): the texts of each bucket and their number.
    """
    central = shared.groupBy("id").agg(F.sum("n").alias("met"))
    ranked = shared.where(F.col("n") > ALL_PAIRS_UP_TO).join(central, "id")
    heads = ranked.groupBy("bucket").agg(
        F.max(F.struct("met", (-F.col("id")).alias("id"))).alias("first"), F.max(F.struct(F.xxhash64("bucket", "id"), "id")).alias("second"))
    heads = heads.select("bucket", F.explode(F.array(-F.col("first")["id"], F.col("second")["id"])).alias("b"))
    few = shared.where(F.col("n") <= ALL_PAIRS_UP_TO).select("bucket", "id")
    pairs = few.join(few.withColumnRenamed("id", "b"), "bucket").where("id < b") \
        .unionByName(shared.select("bucket", "id").join(heads, "bucket").where("id != b"))
    return pairs.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct()


def _missed(docs: DataFrame, shared: DataFrame, roots: DataFrame, sent) -> DataFrame:
    """Pairs (a, b) of large buckets that may be alike and are of different classes so far.

    ``roots`` (id, root) tells the classes of the texts that have links.
    """
    large = shared.where(F.col("n") > ALL_PAIRS_UP_TO).join(roots, "id", "left") \
        .select("bucket", "id", F.coalesce("root", "id").alias("class"))
    mixed_buckets = large.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    open_ = large.join(mixed_buckets, "bucket", "left_semi").select(F.col("id").alias("doc_id"), "class").distinct()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [rarest(x or "", *sent.value) for x in part.column("text").to_pylist()]
                size = [len(x) for x, _, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column(c).to_numpy(), size)) for c in ("doc_id", "class")]
                    + [pa.array(np.concatenate([x for x, _, _ in found])), pa.array(np.concatenate([r for _, r, _ in found])),
                       pa.array(np.repeat([t for _, _, t in found], size))], names=["id", "class", "shingle", "rest", "total"])

    held = docs.select("doc_id", "text").join(open_, "doc_id").mapInArrow(
        of, "id long, class long, shingle long, rest double, total double")
    held = reuse(held.dropDuplicates(["id", "shingle"]))
    # Of two texts the lighter one must share a shingle from an even smaller part of its own.
    needed = 2 * MIN_SIMILARITY / (1 + MIN_SIMILARITY) * (1 - ROUNDING)
    early = F.col("rest") >= needed * F.col("total")
    several = held.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most"), F.bool_or(early).alias("early")) \
        .where("least < most and early").select("shingle")
    held = reuse(held.join(several, "shingle"))
    light = held.where(early).select("shingle", *(F.col(c).alias(f"{c}_") for c in ("id", "class", "rest", "total")))
    alike = (F.col("class") != F.col("class_")) & (F.col("total_") <= F.col("total")) \
        & (F.least("rest", "rest_") >= needed / 2 * (F.col("total") + F.col("total_")))
    return held.join(light, "shingle").where(alike).select(F.least("id", "id_").alias("a"), F.greatest("id", "id_").alias("b")).distinct()


def _links(docs: DataFrame, pairs: DataFrame, sent) -> DataFrame:
    """The pairs whose texts are similar enough."""
    spark = docs.sparkSession
    pairs = reuse(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    path = new_work_dir(spark, "compared")
    docs.select("doc_id", "text").join(wanted, "doc_id").write.parquet(path)
    texts = spark.read.parquet(path)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            alike = []
            for b, x, y in zip(*(batch.column(c).to_pylist() for c in ("b", "x", "y"))):
                if b != last:
                    last, known = b, weighted_shingles(y or "", sent.value[0])
                alike.append(similarity(weighted_shingles(x or "", sent.value[0]), known) >= MIN_SIMILARITY)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(of, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b): the smallest id it is connected to.

    Alternates large and small stars (Kiveris et al., 2014): each round joins every
    id to the smallest neighbour it knows, until nothing changes.
    """
    edges, before = reuse(links.select("a", "b").distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # One row per edge, so repeated ones can wait for the round's last shuffle.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = reuse(small.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct())
        before = now


def classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among near-identical documents.

    ``docs`` needs doc_id and text. Equal texts always share a class; null counts as
    the empty text. Texts under five words are compared as wholes only. Rows that
    repeat a doc_id are one document and all returned. Rows without doc_id get the
    class of an equal text that has one, else null. An empty table stays empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sent = docs.sparkSession.sparkContext.broadcast(cells(docs))
    banded = reuse(_banded(docs, sent))
    texts = banded.groupBy("copy").agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"))
    texts = reuse(texts)
    placed = texts.where("id is not null").select("id", F.explode("bands").alias("bucket"))
    shared = reuse(placed.join(placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket"))
    roots = reuse(components(_links(docs, _candidates(shared), sent)))
    more = reuse(_links(docs, _missed(docs, shared, roots, sent), sent))
    if not more.isEmpty():
        roots = reuse(components(more.unionByName(roots.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))))
    sent.destroy()
    of_text = texts.select("copy", "id").join(roots, "id", "left") \
        .select("copy", F.coalesce("root", "id").alias("class_id"))
    return banded.select("doc_id", "copy").join(of_text, "copy").select("doc_id", "class_id")
