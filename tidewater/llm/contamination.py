"""Finding benchmark items inside training documents.

A test item leaks when a document holds at least ``threshold`` of the item's
shingles (five words in a row).  The item is short and the document may be
very long, so their similarity as sets says nothing; what counts is how much of
the item is contained.

*Search.*  Items are partitioned by size (powers of two of their number of
shingles).  An item's MinHash signature is its shingles with the smallest
hashes; a partition of items with at most ``u`` shingles keeps
``(1 - threshold) * u + 1`` of them.  A document that contains enough of the
item can't miss them all, so looking up signatures in the documents finds
every leak, whatever the documents' length.

*Verification.*  The candidates' documents are read again and the shingles
they share with the item are compared word by word and counted.

Words are letters and digits in lower case; other characters only separate
them.  Decisions belong to the text: equal texts share them, whatever their
ids.  Null, empty and short texts (under five words) contain nothing, and
items under five words take no part: they are too short to tell a leak from
ordinary language.  Only built-in functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators.joins import measured_size
from tidewater.workspace import cut_lineage

WORDS = 5
BROADCAST_BYTES = 32 << 20


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if it was measured to be small."""
    return F.broadcast(df) if measured_size(df)[1] <= BROADCAST_BYTES else df


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(texts: DataFrame, text: str, *keep: str) -> DataFrame:
    """A row for every run of five words: columns ``keep``, ``hash`` and
    ``shingle`` (the words)."""
    split = texts.select(*keep, _words(F.col(text)).alias("_words"))
    starts = F.when(F.size("_words") >= WORDS, F.sequence(F.lit(0), F.size("_words") - WORDS))
    places = split.select(*keep, "_words", F.explode(starts).alias("_at"))
    return places.select(
        *keep,
        F.xxhash64(*[F.get("_words", F.col("_at") + k) for k in range(WORDS)]).alias("hash"),
        F.slice("_words", F.col("_at") + 1, WORDS).alias("shingle"),
    )


def item_shingles(benchmark: DataFrame, text: str, threshold: float) -> DataFrame:
    """Distinct shingles of each distinct item text: ``item`` (hash of the
    text), ``hash``, ``shingle``, ``n`` (the item's number of shingles) and
    ``signed`` (whether it is in the item's signature)."""
    items = benchmark.select(F.col(text).alias("_text")).distinct().withColumn("item", F.xxhash64("_text"))
    found = shingles(items, "_text", "item").distinct()
    own = Window.partitionBy("item")
    ranked = found.withColumns({"n": F.count(F.lit(1)).over(own), "_rank": F.row_number().over(own.orderBy("hash"))})
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    signed = F.col("_rank") <= F.floor((1 - threshold) * largest + 1e-9) + 1
    return ranked.select("item", "hash", "shingle", "n", signed.alias("signed"))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """``key``, ``text_hash``, ``text_bytes``, ``item_id`` and ``containment``
    for every document and the items that it contains.  Items with equal texts
    are searched once and reported under each of their ids."""
    items = cut_lineage(item_shingles(benchmark, item_text, threshold))
    docs = documents.select(
        F.col(key).alias("_key"), F.col(text).alias("_text"), F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")
    )
    same_text = ["text_hash", "text_bytes"]

    signatures = _small(items.where("signed").select("hash", "item"))
    candidates = cut_lineage(
        shingles(docs, "_text", "_key", *same_text).drop("shingle").join(signatures, "hash").select("_key", *same_text, "item").distinct()
    )
    pairs = candidates.select(*same_text, "item").distinct()

    suspects = docs.join(_small(pairs.select(*same_text).distinct()), same_text, "left_semi").dropDuplicates(same_text)
    shared = (
        shingles(suspects, "_text", *same_text)
        .join(_small(items), ["hash", "shingle"])
        .groupBy(*same_text, "item", "n")
        .agg(F.count_distinct("hash").alias("held"))
        .where(F.col("held") >= threshold * F.col("n") - 1e-9)
    )
    verified = shared.join(pairs, [*same_text, "item"], "left_semi")
    ids = benchmark.select(F.xxhash64(item_text).alias("item"), F.col(item_id).alias("item_id")).distinct()
    return candidates.join(verified, [*same_text, "item"]).join(_small(ids), "item").select(
        F.col("_key").alias(key), *same_text, "item_id", (F.col("held") / F.col("n")).alias("containment")
    )


def remove_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``documents`` without the rows whose text contains a benchmark item."""
    leaks = cut_lineage(find_leaks(documents, benchmark, key, text, threshold=threshold).select("text_hash", "text_bytes").distinct())
    marks = _small(leaks.toDF("_hash", "_bytes"))
    same = (F.xxhash64(documents[text]) == marks["_hash"]) & (F.octet_length(documents[text]) == marks["_bytes"])
    return documents.join(marks, same, "left_anti")
