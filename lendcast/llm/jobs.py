"""Each operator applied to the whole ``documents`` table of a data folder.

Every job takes ``(spark, data_dir)`` and returns one row per document unless it
says otherwise. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendcast.llm import (
    byte_pairs, divergence, language_model, mixing, near_duplicates, personal_data, ranked_search, repeats, search,
    sequence_files, sharding, toxicity, word_pieces,
)
from lendcast.session import new_work_dir, reuse

N_SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow sequences and list them as read back from the files."""
    path = new_work_dir(spark, "sequences")
    sequence_files.write_sequences(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return sequence_files.read_documents(spark, path)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.into_shards(rows, N_SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to byte-pair ids and decode them; digests of both."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    encoded = byte_pairs.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents so that large sources, languages and topics weigh less than they hold."""
    docs = reuse(documents(spark, data_dir).select(
        "doc_id", "source", "lang", mixing.topic(F.col("text")).alias("topic"), mixing.words(F.col("text")).alias("n_words")))
    targets = {c: mixing.flattened_shares(docs, c, "n_words") for c in ("source", "lang", "topic")}
    return mixing.mix(docs, targets, "n_words", ["doc_id"])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for all documents."""
    judged = divergence.judged(documents(spark, data_dir).select("doc_id", "lang", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of all documents under a model of those labelled as good, and the verdict."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return language_model.classified(documents(spark, data_dir), trusted)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth label, by checksum of the id, is kept from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, data_dir)
    lexicon = toxicity.learned(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.scored(docs.select("doc_id", "text"), lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the proven spans, and all spans."""
    rows = personal_data.found(documents(spark, data_dir))
    count = lambda k: F.size(F.filter("sure", lambda x: x["kind"] == k)).cast("long")
    spans = F.array_sort(F.concat("sure", "added"), personal_data.by_start)
    return rows.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.listed(F.col("sure")).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(spans).alias("spans"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-identical texts of all documents."""
    return near_duplicates.classes(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each hundredth document, searched by all of its words."""
    docs = documents(spark, data_dir)
    queries = docs.where(F.col("doc_id") % 100 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.top_k(docs, queries)


def documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that best match each benchmark item, to find items that leaked into the corpus."""
    return ranked_search.best_documents(documents(spark, data_dir), _table(spark, data_dir, "benchmark"))


def word_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to ids of a vocabulary with word ends and decode them; digests of both."""
    encoded = word_pieces.encode(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def phrase_report(docs: DataFrame) -> DataFrame:
    """Per document the longest repeated phrase, and digests of all of them and of the text without repetitions.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    found = repeats.repeated_phrases(docs)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("finer")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.finer")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
