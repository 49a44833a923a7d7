"""Toxicity by a weighted word list, found in one pass over each text.

The list is learned from labelled documents: words, and beginnings of words, that
toxic documents hold far more often than others, weighted by their log-odds. Texts
are folded first, so that look-alike letters and digits used as letters do not hide
a word. An Aho-Corasick automaton finds all entries at once. Phrases in which a
listed word is harmless cancel it. The summed weight, set against the text's
length, is turned into a chance by logistic regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendcast.session import reuse

# Characters that stand for Latin letters: digits and signs, Greek, Cyrillic.
LOOKALIKES = str.maketrans(
    "013457@$" "αεικνορτυχ" "авекмнорстухіјѕ",
    "oieastas" "aeiknoptux" "abekmhopctyxijs")
NOT_LETTERS = re.compile(r"[\W\d_]+")

# Phrases in which a listed word is meant literally.
HARMLESS_PHRASES = ("trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "pond scum")

STEMS = (4, 5)  # letters of the word beginnings that may be listed
MOST_LABELLED = 20_000  # labelled documents to learn from, drawn by hash
MIN_DOCUMENTS = 3
MIN_TOXIC_SHARE = 0.8
MOST_ENTRIES = 20_000
WORDS_PER_UNIT = 2000  # the strength of a text this long is divided by 1.2, of one 15 times as long by 2


def folded(text: str) -> str:
    """Lower-case words between single blanks, with look-alike characters replaced."""
    return f" {NOT_LETTERS.sub(' ', text.lower().translate(LOOKALIKES)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries; `` word `` is a whole word, `` stem`` any word that begins so."""
    weights: dict[str, float]
    slope: float = 1.0
    intercept: float = -2.0


def _matcher(weights: dict[str, float]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in HARMLESS_PHRASES:
        found.add_word(folded(phrase), (len(phrase) + 2, None))
    found.make_automaton()
    return found


def _strength(matcher, text: str) -> float:
    """Weight of the listed words outside harmless phrases, less for long texts."""
    words: dict[int, float] = {}
    harmless = []
    for end, (size, weight) in matcher.iter(text):
        start = end - size + 1
        if weight is None:
            harmless.append((start, end))
        else:
            words[start] = max(weight, words.get(start, 0.0))
    total = sum(w for at, w in words.items() if not any(a <= at < b for a, b in harmless))
    return total / (1 + text.count(" ") / WORDS_PER_UNIT) ** 0.25


def strengths(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` by ``strength``; null and empty texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(lexicon.weights)
    others = [f for f in docs.schema.fields if f.name != "text"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(sent.value)
        for batch in batches:
            found = [_strength(matcher, folded(x or "")) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in others), pa.array(found, pa.float64())],
                names=[*(f.name for f in others), "strength"])

    schema = docs.select(*(F.col(f"`{f.name}`") for f in others)).schema.add("strength", "double")
    return docs.mapInArrow(of, schema)


def learned(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn the word list and its calibration from labels (doc_id, toxic).

    At most MOST_LABELLED labelled documents are used. Three quarters give the
    words, the rest fit the logistic curve, so the curve sees words it did not
    choose. Without toxic documents among them the list is empty and every score
    the same low value.
    """
    draw = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").distinct() \
        .orderBy(draw, "toxic").limit(MOST_LABELLED).withColumn("_fits", F.pmod(draw, F.lit(4)) == 0)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # MOST_LABELLED rows

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([folded(x or "") for x in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("_fits"), texts], names=["toxic", "_fits", "text"])

    texts = reuse(labelled.mapInArrow(fold, "toxic int, _fits boolean, text string"))
    words = F.array_remove(F.split("text", " "), "")
    entries = F.array_distinct(F.concat(
        F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" "))),
        *(F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.lit(" "), F.substring(w, 1, n)))
          for n in STEMS)))
    trained_on = texts.where("not _fits")
    sizes = trained_on.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")).first()
    counted = trained_on.select("toxic", F.explode(entries).alias("entry")).groupBy("entry").agg(
        F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    weight = F.log((F.col("t") + 0.5) / (sizes.toxic + 1.0)) - F.log((F.col("c") + 0.5) / (sizes.clean + 1.0))
    rows = counted.where((F.col("t") >= MIN_DOCUMENTS) & (F.col("t") >= MIN_TOXIC_SHARE * (F.col("t") + F.col("c")))) \
        .select("entry", weight.alias("weight")).where("weight > 0").orderBy(F.desc("weight"), "entry").limit(MOST_ENTRIES).collect()
    lexicon = Lexicon({r.entry: r.weight for r in rows})
    fitted = strengths(texts.where("_fits").select("toxic", "text"), lexicon).select(
        F.col("toxic").cast("double").alias("label"), array_to_vector(F.array("strength")).alias("features"))
    fitted = reuse(fitted)
    toxic, n = fitted.agg(F.sum("label"), F.count("label")).first()
    if not toxic or toxic == n:
        return lexicon
    curve = LogisticRegression(regParam=1e-3).fit(fitted)
    return Lexicon(lexicon.weights, max(0.0, float(curve.coefficients[0])), float(curve.intercept))


def scored(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` by ``strength`` and ``toxicity``, the chance (0 to 1) that the text is toxic.

    Only the text counts. Null and empty texts get the score of a text without
    listed words. Repeated rows get equal scores; an empty table stays empty.
    """
    chance = 1 / (1 + F.exp(-(F.lit(lexicon.slope) * F.col("strength") + F.lit(lexicon.intercept))))
    return strengths(docs, lexicon).withColumn("toxicity", chance)
