"""From raw documents to token ids: a pipeline over the corpus operators.

``STAGES`` lists the stages in order.  Each takes the session, the documents its
predecessor kept and the folder with the other tables, and returns documents
with the same columns; the last returns token ids.  ``run`` writes every stage's
result as Parquet and reads it again for the next, so a lost executor costs one
stage's tasks at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, contamination, language_id, order_minhash, secret_scan
from tidewater.llm.queries import WORD_TOKENIZER
from tidewater.sources.tables import read_table
from tidewater.workspace import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or a likely language; fill in missing
    languages."""
    kept = {name: name if name == "text" else f"kept_{name}" for name in docs.columns}
    found = language_id.predict(docs.toDF(*kept.values()), language_id.train(docs), list(kept.values()))
    likely = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5))
    return likely.withColumn("kept_lang", F.coalesce("kept_lang", "lang_pred")).select(*[F.col(new).alias(name) for name, new in kept.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return order_minhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return contamination.remove_leaks(docs, read_table(spark, data_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (little-endian 32-bit) and their number for each document."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return bpe.encode(docs, tokenizer, "doc_id").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep known languages", keep_known_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("blank out secrets", blank_out_secrets),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    root = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
