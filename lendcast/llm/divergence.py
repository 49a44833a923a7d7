"""Quality rules: counts of symbols and repetition, and divergence from the language's usual make-up.

Running text of one language has a steady mix of character classes and of its
commonest words. Lists, tables, code and generated filler do not. Each document
is compared with the average of its language by Jensen-Shannon distance. All
measures are SQL expressions over one row, so a document is never taken apart
across the cluster; only the language averages need a shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcast.session import reuse

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The ten commonest words of each language; documents of other languages are compared by all of them.
COMMON_WORDS = {
    "en": "the,of,and,to,in,is,that,for,was,with",
    "de": "der,die,und,in,den,von,zu,das,mit,sich",
    "fr": "de,la,le,et,les,des,en,un,du,une",
    "es": "de,la,que,el,en,y,a,los,se,del",
}
N_COMMON = 10
# Characters by class; what no class takes counts as letters.
CLASSES = {"capitals": r"\p{Lu}+", "digits": r"\p{N}+", "marks": r"[.,;:!?'\"()-]+", "symbols": r"[^\p{L}\p{N}.,;:!?'\"()-]+"}

# A document is judged by divergence only from this many words on.
GUARD_WORDS = 50
# Distances, from 0 to 1, above which a document is no running text of its language.
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.20
# Few words make a rough histogram: the limit for words is higher by this over the root of their number.
SHORT_TEXT_ALLOWANCE = 0.70


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    pairs = F.zip_with(placed, F.slice(placed, 2, F.size(windows)), lambda a, b: F.when(
        a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, none, lambda at, i: F.struct(
        (at["n"] + F.least(F.lit(WINDOW), i - at["last"])).alias("n"), i.alias("last")))["n"]


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts to each document; a null text has none.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word, equal to an earlier line), n_repeat_words (words inside a window
    of eight words that the text holds twice or more) and, as input of the
    divergence, ``_joined`` (the words without space) and ``_words``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    long = F.size("_words") >= WINDOW
    return (
        docs.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
        .withColumn("_lines", lines)
        .withColumn("_joined", F.array_join("_words", ""))
        .withColumn("_windows", F.when(long, F.transform(
            F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice(F.col("_words"), i, WINDOW)))))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length("_joined").cast("long"))
        .withColumn("n_symbols", (F.length("_joined") - F.length(F.regexp_replace("_joined", SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.when(
            long & (F.size(F.array_distinct("_windows")) < F.size("_windows")), _repeat_words(F.col("_windows"))
        ).otherwise(F.lit(0).cast("long")))
        .drop("_lines", "_windows")
    )


def _common_word_letters(words: Column, lang: Column) -> Column:
    """One letter per word: a, b, c ... for the language's common words, a full stop for others."""
    lists = F.create_map(*(F.lit(x) for pair in COMMON_WORDS.items() for x in pair))
    common = F.coalesce(F.element_at(lists, lang), F.lit(COMMON_WORDS["en"]))
    letters = "".join(chr(ord("a") + i) for i in range(N_COMMON))
    return F.array_join(F.transform(words, lambda w: F.substring(
        F.lit("." + letters), F.find_in_set(F.lower(w), common) + 1, F.lit(1))), "")


def _distance(own: Column, usual: Column) -> Column:
    """Jensen-Shannon distance of two count arrays, with base 2: 0 for equal shapes, 1 for disjoint ones."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    shares = lambda x, whole: F.transform(x, lambda n: F.try_divide(n, whole))
    p, q = shares(own, total(own)), shares(usual, total(usual))
    part = lambda a, b: F.when(a > 0, a * F.log2(F.try_divide(2 * a, a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2))))


def judged(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Replace ``text`` by its measures, the verdicts and both distances.

    ``base_failed``: fewer than 20 words, or over 30 % of the words repeated.
    ``kept``: false if base_failed; else true for texts under GUARD_WORDS words,
    whose shares say little, and for texts whose distances to their language
    stay within the limits. The language's average counts every document that
    passes the base rule and the guard; without one, distances are null and the
    document is kept. Null languages form a group of their own. An empty table
    stays empty; every row gets a verdict, repeated rows the same one.
    """
    counts = measured(docs, text).withColumn("_found", _common_word_letters(F.col("_words"), F.col(lang)))
    left = {name: F.length("_joined") - F.length(F.regexp_replace("_joined", cls, "")) for name, cls in CLASSES.items()}
    hits = [F.length("_found") - F.length(F.replace(F.col("_found"), F.lit(chr(ord("a") + i)), F.lit("")))
            for i in range(N_COMMON)]
    counts = reuse(
        counts.withColumns({f"_c{i}": n for i, n in enumerate(left.values())} | {f"_w{i}": n for i, n in enumerate(hits)})
        .drop(text, "_words", "_joined", "_found"))
    of = lambda prefix, n, total: F.array(*(F.col(f"{prefix}{i}").cast("double") for i in range(n)), (
        F.col(total) - reduce(add, (F.col(f"{prefix}{i}") for i in range(n)))).cast("double"))
    counts = counts.withColumn("_chars", of("_c", len(CLASSES), "word_chars")) \
        .withColumn("_common", of("_w", N_COMMON, "n_words")) \
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))) \
        .withColumn("_long", F.col("n_words") >= GUARD_WORDS)
    mean = lambda c, n: F.array(*(F.avg(F.try_divide(F.col(c)[i], F.col(total))) for total, i in (
        ("word_chars" if c == "_chars" else "n_words", i) for i in range(n))))
    usual = counts.where("_long and not base_failed").groupBy(F.col(lang).alias("_lang")).agg(
        mean("_chars", len(CLASSES) + 1).alias("_usual_chars"), mean("_common", N_COMMON + 1).alias("_usual_common"))
    compared = counts.join(usual, F.col(lang).eqNullSafe(F.col("_lang")), "left").withColumns({
        "character_distance": F.when(F.col("_long"), _distance(F.col("_chars"), F.col("_usual_chars"))),
        "word_distance": F.when(F.col("_long"), _distance(F.col("_common"), F.col("_usual_common")))})
    word_limit = MAX_WORD_DISTANCE + SHORT_TEXT_ALLOWANCE / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    usual_text = F.coalesce((F.col("character_distance") <= MAX_CHARACTER_DISTANCE)
                            & (F.col("word_distance") <= word_limit), F.lit(True))
    return compared.withColumn("kept", ~F.col("base_failed") & usual_text) \
        .drop(*(c for c in compared.columns if c.startswith("_")))
