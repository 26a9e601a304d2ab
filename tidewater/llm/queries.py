"""The corpus operators applied to the standard tables.

Every function takes the session and the folder with the tables, reads the
whole table and returns one row per document, page or match.
"""

from __future__ import annotations

import hashlib
import os
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, contamination, cover_tree, language_id, language_model, merkle, mixing, order_minhash, quality, resampling, secret_scan, warc
from tidewater.operators.numbering import number_rows
from tidewater.sources.tables import read_table
from tidewater.workspace import run_dir

WORD_TOKENIZER = "word_bpe_49k.json"


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _held_out(folds: int, part: int) -> Column:
    return F.coalesce(_fold(folds) == part, F.lit(False)).alias("held_out")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates that each document belongs to."""
    found = order_minhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0)
    model = quality.train(quality.labelled_texts(documents, labels, "doc_id", "text", "quality"))
    scored = quality.score(documents, model, "doc_id")
    return scored.select("doc_id", _held_out(5, 0), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors by inner product for one vector in a hundred."""
    return cover_tree.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back as chunks.  A record's
    last chunk has the size and digest of its whole payload."""
    path = run_dir(spark, "warc")
    warc.write(read_table(spark, data_dir, "pages"), path)
    records = warc.read(spark, path).where("is_last")
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.train(documents.where(_fold(4) != 2))
    found = language_id.predict(documents, model, ["doc_id"])
    return found.select("doc_id", _held_out(4, 2), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"), "doc_id")
    patterns = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in secret_scan.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    found = contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language_model.train(documents.where(_fold(7) != 2))
    scored = language_model.score(documents, model, "doc_id")
    return scored.select("doc_id", _held_out(7, 2), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    tokenizer = bpe.read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    shared = spark.sparkContext.broadcast(tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One pass through Python: the ids and decoded texts, several times the
        # size of the input, stay in the task.
        for batch in bpe.decode_batches(bpe.encode_batches(batches, shared.value), shared.value):
            ids, decoded = batch.column("ids").to_pylist(), batch.column("decoded").cast(pa.binary()).to_pylist()
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                *(pa.array([hashlib.sha256(x).hexdigest() for x in values]) for values in (ids, decoded)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return read_table(spark, data_dir, "documents").select("doc_id", "text").mapInArrow(digest, schema)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix takes of every document.  Sources weigh 5, 2 and 1 in
    turn, by name, those without a name last."""
    documents = read_table(spark, data_dir, "documents")
    names = documents.select("source").distinct()
    turns = number_rows(names, [], [F.col("source").isNull(), F.col("source")], "turn")
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("turn") % 3 + 1).cast("int"))
    mixed = mixing.mix(documents, turns.select("source", weight.alias("weight")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a delivery in which one
    document in five has lost its capitals A to Z."""
    documents = read_table(spark, data_dir, "documents")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        F.col("doc_id").alias("id"),
        F.col("source").alias("group"),
        merkle.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(_fold(5) == 0, merkle.row_digest(*fields, small)).alias("claimed"),
    )
    return merkle.prove(leaves).withColumnRenamed("id", "doc_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document in twenty, drawn to resemble the benchmark's texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
