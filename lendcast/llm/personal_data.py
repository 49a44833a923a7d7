"""Personal data: spans that strict formats prove, and spans that a trained model adds.

Strict forms of mail and network addresses, card and telephone numbers that pass
their checks are always personal data. Beyond them, generators propose every run of
neighbouring digit groups in the text and every mail address written in words, such
as ``jo (at) example (dot) org``, so proposals overlap and most are wrong.
Gradient-boosted trees weigh each by format and context, and thresholds calibrated on
held-out spans select. The trees learn from the strict spans themselves: a proven span
is right, also when its country code is left out, and any other cut of it is wrong. So
are dates, amounts and plain numbers without a word such as "call" before them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcast.session import new_work_dir, reuse

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # a match starts where its digits do
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Proposals are made of neighbouring digit groups with at most two signs between them.
GROUP = re.compile(r"\+?\(?[0-9]+")
BETWEEN = re.compile(r"[ ()./-]{0,2}")
FEWEST_DIGITS, MOST_DIGITS, CARD_DIGITS = 7, 19, 14
# The parts of a mail address that is written in words.
AT = re.compile(r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| at ", re.I)
DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |\.)"
HOST = re.compile(rf"[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+", re.I)
WORDED_DOT = re.compile(DOT, re.I)
CONTEXT = 24
CONTEXT_WORDS = re.compile(r"phone|tel|call|mobil|fax|card|visa|pay|karte|carte|tarjeta|mail|contact|write", re.I)
DATE = re.compile(r"(?:19|20)[0-9]{2}([-/. ])[0-9]{1,2}\1[0-9]{1,2}(?![0-9])|[0-9]{1,2}([-/. ])[0-9]{1,2}\2(?:19|20)[0-9]{2}(?![0-9])")
AMOUNT = re.compile(r"[$€£%]")

MOST_EXAMPLES = 20_000  # proposals of each label to learn from, drawn by hash
FEWEST_EXAMPLES = 20  # of each label, below which nothing is added
WRONG_PER_TEXT = 50  # wrong proposals of a text that may serve as examples; open ones are all weighed
HELD_OUT = 5  # one example in so many calibrates the thresholds
MIN_PRECISION = 0.98


def passes_luhn(digits: str) -> bool:
    """The check digit of card numbers."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = EMAIL.match(text, start) if start < at else None
        if found:
            yield found.span()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """(kind, start, end, verdict) of the strict forms, leftmost first and without overlap within a kind.

    The verdict is 1 for a span that passes its checks, 0 for one that fails them and
    -1 for one with too many digits, which may hold several numbers.
    """
    yield from (("email", start, end, 1) for start, end in _emails(text))
    for m in IP.finditer(text):
        yield "ip", m.start(), m.end(), int(all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split(".")))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if len(digits) >= 14:
            yield "card", m.start(), m.end(), -1 if len(digits) > 19 else int(passes_luhn(digits))
    for m in PHONE.finditer(text):
        n = len(re.sub("[^0-9]", "", m[0]))
        yield "phone", m.start(), m.end(), -1 if n > 15 else int(n >= 10)


def number_proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of every run of whole neighbouring digit groups with as many digits as numbers have.

    Groups of fewer than two digits on average are tables or lists, not numbers.
    """
    groups = [(m.start(), m.end(), m.end() - m.start() - m[0].count("+") - m[0].count("(")) for m in GROUP.finditer(text)]
    for i, (first, last, n) in enumerate(groups):
        j = i
        while n <= MOST_DIGITS:
            if n >= max(FEWEST_DIGITS, 2 * (j - i + 1)):
                yield KINDS.index("phone" if text[first] in "+(" or n < CARD_DIGITS else "card"), first, last
            j += 1
            if j == len(groups) or groups[j][0] - last > 2 or not BETWEEN.fullmatch(text, last, groups[j][0]):
                break
            last, n = groups[j][1], n + groups[j][2]


def worded_emails(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """(start, end, address, plain) of addresses with words for @; ``plain`` if nothing but "at" tells one from prose."""
    done = 0
    for at in AT.finditer(text):
        start = at.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = HOST.match(text, at.end()) if start < at.start() else None
        if host:
            done = host.end()
            dots = WORDED_DOT.findall(host[0])
            yield start, done, f"{text[start:at.start()]}@{WORDED_DOT.sub('.', host[0])}", at[0].lower() == " at " and "." in dots
        else:
            done = max(done, at.start())


def features(kind: int, span: str, before: str, after: str) -> list[float]:
    """What the trees see: the span's format and the text around it."""
    groups = [len(x) for x in re.findall("[0-9]+" if kind >= KINDS.index("card") else "[A-Za-z0-9]+", span)] or [0]
    return [float(x) for x in (
        kind, sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1], span[:1] == "+", "(" in span,
        passes_luhn("".join(re.findall("[0-9]", span))), span.count("."), span.count("-"), span.count(" "),
        before[-1:].isalnum(), after[:1].isalnum(), before.rstrip(" (-./+")[-1:].isdigit(), after.lstrip(" (-./")[:1].isdigit(),
        bool(CONTEXT_WORDS.search(before)))]


class _Places:
    """Answers whether a span overlaps any of the given ones, in logarithmic time."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touch(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, end - 1) - 1
        return at >= 0 and self.ends[at] > start


def examined(text: str) -> tuple[list[dict], list[dict]]:
    """The proven spans of ``text``, and proposals with label 1 (proven), 0 (wrong) or -1 (open)."""
    strict = list(strict_spans(text))
    sure = [(KINDS.index(kind), start, end) for kind, start, end, verdict in strict if verdict == 1]
    proven, phone = set(sure), KINDS.index("phone")
    taken = _Places([(start, end) for _, start, end in sure])
    failed = _Places([(start, end) for _, start, end, verdict in strict if verdict == 0])
    dates = _Places([m.span() for m in DATE.finditer(text)])
    found, n_wrong = [], 0

    def add(kind: int, start: int, end: int, label: int, span: str, before_at: int) -> None:
        found.append({"kind": kind, "start": start, "end": end, "label": label, "features": features(
            kind, span, text[max(0, before_at - CONTEXT):before_at], text[end:end + CONTEXT])})

    for kind, start, end in number_proposals(text):
        before, after = text[max(0, start - CONTEXT):start], text[end:end + 2]
        wrong = (
            taken.touch(start, end) or failed.touch(start, end) or dates.touch(start, end)
            or before[-1:].isalpha() or after[:1].isalpha()  # part of a name or key
            or AMOUNT.search(before[-2:] + after) or text[start:end].isdigit() and not CONTEXT_WORDS.search(before))
        label = 1 if (kind, start, end) in proven else 0 if wrong else -1
        n_wrong += label == 0
        if label or n_wrong <= WRONG_PER_TEXT:
            add(kind, start, end, label, text[start:end], start)
    for kind, start, end in sure:
        if kind == phone:  # the same number as written within its country
            code = GROUP.match(text, start)
            national = GROUP.search(text, code.end(), end)
            if national and sum(map(str.isdigit, text[national.start():end])) >= FEWEST_DIGITS:
                add(kind, national.start(), end, 1, text[national.start():end], start)
        elif kind == KINDS.index("email"):
            add(kind, start, end, 1, text[start:end], start)
    for start, end, address, plain in worded_emails(text):
        add(KINDS.index("email"), start, end, 0 if plain or taken.touch(start, end) else -1, address, start)
    return [{"kind": k, "start": s, "end": e} for k, s, e in sure], found


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_PROPOSAL = pa.struct([*_SPAN, pa.field("label", pa.int32()), pa.field("features", pa.list_(pa.float64()))])


def examined_texts(docs: DataFrame) -> DataFrame:
    """doc_id, a number for the row, its proven spans and its proposals; null texts have none."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [examined(x or "") for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_row"), pa.array([x for x, _ in found], pa.list_(_SPAN)),
                 pa.array([x for _, x in found], pa.list_(_PROPOSAL))], names=["doc_id", "_row", "sure", "proposals"])

    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("_row"), "text")
    return rows.mapInArrow(of, """doc_id long, _row long, sure array<struct<kind:int,start:int,end:int>>,
        proposals array<struct<kind:int,start:int,end:int,label:int,features:array<double>>>""")


@dataclass(frozen=True)
class Selector:
    """The trees and, per kind, the score from which a proposal counts."""
    trees: GBTClassificationModel
    thresholds: dict[int, float]

    def scored(self, spans: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) to rows with ``features``."""
        of = self.trees.transform(spans.withColumn("features", array_to_vector("features")))
        return of.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def trained(proposals: DataFrame) -> Selector | None:
    """Fit trees to labelled proposals and calibrate a threshold per kind; None with too few examples.

    A threshold is the lowest score at which the held-out proposals above it are
    right at least MIN_PRECISION of the time.
    """
    draw = F.xxhash64("_row", "start", "end", "kind")
    some = lambda label: proposals.where(F.col("label") == label).select(
        F.col("label").cast("double").alias("label"), "kind", "features", draw.alias("_draw")).orderBy("_draw").limit(MOST_EXAMPLES)
    examples = reuse(some(0).unionByName(some(1)))
    held = F.pmod("_draw", F.lit(HELD_OUT)) == 0
    fit, sizes = examples.where(~held), {r.label: r["count"] for r in examples.where(~held).groupBy("label").count().collect()}
    if min(sizes.get(0.0, 0), sizes.get(1.0, 0)) < FEWEST_EXAMPLES:
        return None
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, cacheNodeIds=True).fit(
        fit.select("label", array_to_vector("features").alias("features")).coalesce(4))
    thresholds = {}
    for kind, rows in Selector(trees, {}).scored(examples.where(held)).toPandas().groupby("kind"):
        rows = rows.sort_values("score", ascending=False)
        precise = rows.score[rows.label.cumsum() / range(1, len(rows) + 1) >= MIN_PRECISION]
        if len(precise):
            thresholds[int(kind)] = max(0.5, float(precise.iloc[-1]))
    return Selector(trees, thresholds)


def found(docs: DataFrame) -> DataFrame:
    """doc_id, ``sure`` and ``added``: arrays of (kind, start, end) in code points, by start and kind.

    ``sure`` holds the proven spans; ``added`` what the trees select beyond them:
    of proposals that overlap, the one with the highest score. Null and empty texts
    have no spans. Repeated rows stay and get equal results. With too few numbers to
    learn from, nothing is added. An empty table stays empty.
    """
    path = new_work_dir(docs.sparkSession, "spans")
    examined_texts(docs).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    proposals = rows.select("_row", F.explode("proposals").alias("p")).select("_row", "p.*")
    selector = trained(proposals)
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    if selector is None:
        return rows.select("doc_id", F.array_sort("sure", by_start).alias("sure"), none.alias("added"))
    kinds = [F.lit(x) for pair in selector.thresholds.items() for x in pair]
    least = F.coalesce(F.element_at(F.create_map(*kinds), F.col("kind")), F.lit(2.0)) if kinds else F.lit(2.0)
    chosen = selector.scored(proposals.where("label = -1")).where(F.col("score") >= least) \
        .groupBy("_row").agg(F.collect_list(F.struct("score", "kind", "start", "end")).alias("_all"))  # of one text
    best = F.filter("_all", lambda x: ~F.exists("_all", lambda y: (
        (y["start"] < x["end"]) & (x["start"] < y["end"]) & (_rank(y) > _rank(x)))))
    spans = F.transform(best, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return rows.join(chosen.select("_row", spans.alias("_added")), "_row", "left").select(
        "doc_id", F.array_sort("sure", by_start).alias("sure"),
        F.array_sort(F.coalesce("_added", none), by_start).alias("added"))


def _rank(span: Column) -> Column:
    """Order of overlapping proposals: by score, then length, then place."""
    return F.struct(span["score"], span["end"] - span["start"], -span["start"], -span["kind"])


def by_start(a: Column, b: Column) -> Column:
    """Comparison for sorting spans by start, then kind."""
    before = F.struct(a["start"], a["kind"], a["end"]) < F.struct(b["start"], b["kind"], b["end"])
    return F.when(before, -1).when(a == b, 0).otherwise(1)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans merge under the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], x[0])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; other columns and texts stay as they are.

    Null texts stay null. Any further columns may have any names.
    """
    columns = docs.columns
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*(docs[f"`{c}`"] for c in columns)).alias("doc"))
    rows = found(keyed.select(F.col("key").alias("doc_id"), "doc.text")).withColumn("spans", F.concat("sure", "added")) \
        .where(F.size("spans") > 0).select(F.col("doc_id").alias("key"), "spans").dropDuplicates(["key"])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # the spans come first, then the columns in order
            values = batch.columns[1:]
            at = columns.index("text")
            values[at] = pa.array([
                text if not spans else redacted(text, [(x["kind"], x["start"], x["end"]) for x in spans])
                for text, spans in zip(values[at].to_pylist(), batch.column(0).to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays(values, names=columns)

    joined = keyed.join(rows, "key", "left").select("spans", "doc.*")
    return joined.toDF(*map(str, range(len(columns) + 1))).mapInArrow(of, docs.schema)
