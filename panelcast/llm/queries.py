"""Corpus jobs: each reads its table under `data_dir` and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (byte_bpe, decontaminate, divergence, embeddings, line_dedup,
                           pair_bpe, prefix_trie, quality, secrets, simhash, token_store, warc)
from panelcast.session import work_path

QUALITY_THRESHOLD = 0.3
MAX_FINGERPRINT_BITS = 2
WORDS_PER_SHINGLE = 3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int, key: str = "doc_id"):
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in few bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"),
                                    words_per_shingle=WORDS_PER_SHINGLE, max_bits=MAX_FINGERPRINT_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in documents, counted and located."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    joined = lambda spans: F.expr(f"array_join(transform({spans}, s -> "
                                  "concat_ws(':', s.kind, s.begin, s.stop)), ',')")
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)")
    base = joined("filter(spans, s -> s.kind <> 'random')")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KNOWN],
                        F.sha2(base, 256).alias("base_sha256"), joined("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web pages written as WARC archives and read back from them."""
    path = work_path(spark, "archives", data_dir, fresh=True)
    warc.write_archives(table(spark, data_dir, "pages"), path)
    page = lambda name: F.split(name, ":")[2].cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many of its pages."""
    return line_dedup.drop_boilerplate(table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by cosine, with the number of near-duplicates of each."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenised into searchable shard files, and where each document lies there."""
    path = work_path(spark, "token_shards", data_dir, fresh=True)
    token_store.write_shards(table(spark, data_dir, "documents"), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_store.read_shards(spark, path)


def _token_digests(docs: DataFrame) -> DataFrame:
    decoded = byte_bpe.encode_and_decode(docs)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded to byte-level BPE ids and decoded again, as digests of both."""
    return _token_digests(table(spark, data_dir, "documents"))


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded by a byte-level tokenizer file and decoded again, as digests of both."""
    decoded = pair_bpe.encode_and_decode(table(spark, data_dir, "documents"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words lie from its language's other sources, and which words."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def shared_conversation_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations' turns, with what storing each beginning once saves."""
    return prefix_trie.prefix_trie(table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which ones."""
    found = decontaminate.find_overlaps(table(spark, data_dir, "documents"),
                                        table(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(hit_words, 0L, (s, x) -> x - s)")
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def _quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    return quality.train(docs, table(spark, data_dir, "labels"), fold(5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of documents; a fifth of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    return quality.score_texts(docs, _quality_model(spark, docs, data_dir)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: documents that the quality classifier accepts, each row judged by its own text.

    Null texts are judged as empty ones."""
    return quality.keep_good_texts(docs, _quality_model(spark, docs, data_dir), QUALITY_THRESHOLD)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: all documents, without their source's boilerplate lines."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: the document with the smallest id of each group of near-duplicates.

    A document without an id stays only if no other of its group has one. Rows that share
    an id but differ in text are documents of their own.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    groups = simhash.near_duplicates(keyed.select("row_key", "row.text"), "row_key",
                                     words_per_shingle=WORDS_PER_SHINGLE, max_bits=MAX_FINGERPRINT_BITS)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = (keyed.select("row_key", "row.doc_id").join(groups.distinct(), "row_key")
            .groupBy("component_id").agg(first.alias("first")).select("first.row_key"))
    # Two rows are one document only if a longer hash of their texts agrees as well.
    return (keyed.join(kept, "row_key", "left_semi")
            .withColumns({"id": F.col("row.doc_id"), "digest": F.sha2("row.text", 256)})
            .dropDuplicates(["row_key", "id", "digest"]).select("row.*"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: documents that hold no benchmark text."""
    return decontaminate.remove_overlaps(docs, table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Stage: byte-level token ids of the documents, and the text they decode to."""
    return byte_bpe.encode_and_decode(docs)
