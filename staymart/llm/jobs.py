"""One function per named job over the corpus tables; each takes ``(spark, source_dir)``.

The jobs apply the operators of this package with production settings to whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.ann_graph import build_index, search
from staymart.llm.bpe import encode_words
from staymart.llm.centroids import cluster_vectors
from staymart.llm.decontaminate import find_leaks
from staymart.llm.jaccard_join import near_duplicates
from staymart.llm.license_scan import scan_licenses
from staymart.llm.mixing import mix_sources
from staymart.llm.pii import KINDS, personal_data
from staymart.llm.pii import train as train_pii
from staymart.llm.storage import read_table, stored
from staymart.llm.suffix_index import remove_repeats
from staymart.llm.token_store import read_tokens, write_tokens
from staymart.llm.toxicity import toxicity, train
from staymart.llm.warc import read_records, write_archives
from staymart.session import fresh_location


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_held_out_fold(id_col: str = "doc_id"):
    """True for the third of the ids that no model may learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(~in_held_out_fold())
    scored = docs.select("doc_id", F.coalesce(in_held_out_fold(), F.lit(False)).alias("held_out"),
                         toxicity("text", train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-pair ids of every document and their decoded text, as digests."""
    docs = read_table(spark, source_dir, "documents")
    return encode_words(docs, tokenizer_path("word_bpe_49k.json"), keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of every document to compressed files and describe what they hold."""
    path = fresh_location(spark, "tokens")
    write_tokens(read_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_tokens(spark.read.parquet(path), with_ids=False)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives, read all records back and describe them."""
    folder = fresh_location(spark, "archives")
    index = stored(write_archives(read_table(spark, source_dir, "pages"), folder), "archive-index")
    return read_records(index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of documents that repeat a benchmark item, exactly or with few edits."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in all documents, with the license each one means."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    found = docs.select("doc_id", personal_data("text", train_pii(docs)).alias("found"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    strict = F.filter("found", lambda s: s.strict)
    kinds = strict["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows to every fiftieth embedding."""
    vectors = read_table(spark, source_dir, "embeddings")
    index = stored(build_index(vectors), "vector-index")
    return search(index, vectors.where(F.col("vec_id") % 50 == 0))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document: four-word shingles, 85 % alike."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, source_dir, "documents")).drop("removed")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 3, 1, 2 in turn."""
    return mix_sources(read_table(spark, source_dir, "documents"))


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with distances and inertia."""
    return cluster_vectors(read_table(spark, source_dir, "embeddings"))
