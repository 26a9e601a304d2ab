"""Mixing sources to target weights by Sainte-Laguë apportionment.

*Targets.*  The mix has as many words as all documents together.  Each source
gets a share by its weight, but at most ``repeats`` times its own words; what is
over is shared out again by weight until no source is above that.

*Blocks.*  The mix is made of blocks of ``block_words`` words.  Every block goes
to the source with the highest quotient ``target / (2 * blocks so far + 1)``.  A
source's blocks are dealt to its shards in the same way, by the words that each
shard holds.  Almost all blocks can be given at once, since a source is never
further from its exact share than the number of sources allows; only the last few
are ranked by quotient.

*Selection.*  A shard holds documents by a hash of their id.  ``seed`` fixes the
order of its documents, and so the content of its blocks.  The shard gives blocks
from its start on, as often round as its quota asks, so nearly all documents are
taken whole.  The same seed and rows always give the same mix.

Defined results: a null text has no words and is never taken; a null source is a
source like any other; a source without a weight, or with weight zero or less,
gets nothing; repeated rows each count; no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows
from tidewater.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
_VOTES_PER_WORD = 1000


def _key(source: Column) -> Column:
    """A source's name as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("-"))


def apportion(parties: DataFrame) -> DataFrame:
    """Seats of each party by the Sainte-Laguë method.

    ``parties`` has ``house`` (each house is apportioned by itself), ``party``
    (unique in its house), ``votes`` (integer) and ``seats`` (of the whole house).
    Returns ``house``, ``party`` and ``quota`` for the parties with votes; equal
    quotients go to the smaller party."""
    parties = parties.where("votes > 0")
    totals = parties.groupBy("house").agg(F.sum("votes").alias("_votes"), (F.count(F.lit(1)) / 2).alias("_slack"))
    share = F.col("votes") / F.col("_votes")
    # No party has fewer seats than at ``seats - slack``, or more than at ``seats + slack``.
    sure = F.floor(share * F.greatest(F.col("seats") - F.col("_slack"), F.lit(0.0)) + 0.5)
    most = F.floor(share * (F.col("seats") + F.col("_slack")) + 0.5)
    bounded = parties.join(totals, "house").select("house", "party", "votes", "seats", sure.alias("_sure"), most.alias("_most"))
    open_seats = bounded.groupBy("house").agg((F.first("seats") - F.sum("_sure")).alias("_open"))
    asked = bounded.withColumn("_seat", F.explode(F.sequence("_sure", F.col("_most") + 1)))
    asked = asked.select("house", "party", "_sure", (F.col("votes") / (2 * F.col("_seat") + 1)).alias("_quotient"))
    ranked = number_rows(asked, ["house"], [F.desc("_quotient"), F.asc("party")], "_rank").join(open_seats, "house")
    return ranked.groupBy("house", "party").agg((F.first("_sure") + F.count_if(F.col("_rank") < F.col("_open"))).alias("quota"))


def source_targets(sources: DataFrame, repeats: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the ``target`` of each."""
    cap = F.col("source_size") * repeats
    full = cap <= F.col("weight") * F.col("_level")
    level, seen = 0.0, -1
    while True:  # each pass fills at least one more source, in practice most of them at once
        row = (
            sources.withColumn("_level", F.lit(level))
            .agg(
                F.sum("source_size").alias("total"),
                F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("given"),
                F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)).alias("open"),
                F.count_if(full).alias("full"),
            )
            .first()
        )
        if row["full"] == seen or not row["open"]:
            break
        level, seen = float((row["total"] - row["given"]) / row["open"]), row["full"]
    if not row["open"]:
        level = float("inf")
    wanted = F.when(F.col("weight") > 0, F.least(F.col("weight") * F.lit(level), cap.cast("double"))).otherwise(0.0)
    return sources.withColumn("target", wanted)


def mix(
    documents: DataFrame,
    weights: DataFrame,
    seed: int = 0,
    repeats: int = 3,
    block_words: int = 16,
    shard_words: int = 1 << 22,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` has ``doc_id``, ``source`` and ``text``; ``weights`` has each
    ``source`` once, with its ``weight``.  Returns ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken``:
    whole passes through the document and, for one document a shard, a part."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", _key(F.col("source")).alias("party"), words.alias("size")), "mixing")
    total = sized.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64(F.lit("shard"), F.lit(seed), "doc_id"), F.lit(total // shard_words + 1))
    sized = sized.withColumn("shard", shard)

    shards = stored(sized.groupBy("party", "shard").agg(F.sum("size").alias("shard_size")), "mixing")
    weighed = weights.select(_key(F.col("source")).alias("party"), F.coalesce("weight", F.lit(0)).alias("weight"))
    sources = shards.groupBy("party").agg(F.sum("shard_size").alias("source_size")).join(weighed, "party", "left").fillna(0, ["weight"])
    sources = source_targets(stored(sources, "mixing"), repeats)

    votes = F.round(F.col("target") * _VOTES_PER_WORD).cast("long")
    blocks = F.lit(round((sources.agg(F.sum("target")).first()[0] or 0) / block_words)).cast("long")
    quotas = apportion(sources.select(F.lit("mix").alias("house"), "party", votes.alias("votes"), blocks.alias("seats")))
    quotas = quotas.select(F.col("party").alias("house"), F.col("quota").alias("seats"))
    dealt = apportion(
        shards.select(F.col("party").alias("house"), F.col("shard").alias("party"), F.col("shard_size").alias("votes")).join(quotas, "house")
    ).select(F.col("house").alias("party"), F.col("party").alias("shard"), "quota")
    shards = shards.join(dealt, ["party", "shard"], "left").join(sources.select("party", "source_size", "target"), "party")
    given = F.least(F.coalesce("quota", F.lit(0)) * block_words, F.col("shard_size") * repeats)
    shards = shards.select("party", "shard", "shard_size", "source_size", "target", given.alias("given"))

    order = Window.partitionBy("party", "shard").orderBy(F.xxhash64(F.lit("order"), F.lit(seed), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("start", F.coalesce(start, F.lit(0))).join(shards, ["party", "shard"])
    rounds = F.when(F.col("shard_size") > 0, F.expr("given div shard_size")).otherwise(0)
    rest = F.when(F.col("shard_size") > 0, F.col("given") % F.col("shard_size")).otherwise(0)
    part = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + part).alias("taken"))


def mixed_texts(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The texts of a mix: ``doc_id``, ``copy`` (from 1) and ``text``.  The last
    copy of a document may be its beginning only.  Needs unique ids."""
    shares = taken.where("taken > 0").select("doc_id", "size", "taken")
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    rows = documents.select("doc_id", "text").join(shares, "doc_id").withColumn("copy", F.explode(copies))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), F.greatest(left, F.lit(0))), ""))
    return rows.select("doc_id", "copy", text.alias("text"))
