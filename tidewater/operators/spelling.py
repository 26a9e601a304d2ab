"""Nearest vocabulary entries for misspelt words, without comparing all pairs.

Words and entries meet in a join on keys.  Short entries are indexed by what is left
of them when up to ``max_edits`` characters are left out: two words that close have
such a remainder in common.  Long entries would have too many remainders.  They are
cut into ``max_edits + 1`` pieces, one of which must occur unchanged in the word, at
most ``max_edits`` places away.  Either way no near entry is missed.

A word has dozens of keys, so the keys are far larger than the lists they come from.
They are made in many tasks and meet in a shuffle join; neither side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 20  # characters


def _numbers(first: Column | int, last: Column | int) -> Column:
    """The whole numbers from ``first`` to ``last``, none if it is smaller."""
    first, last = (F.lit(x) if isinstance(x, int) else x for x in (first, last))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _remainders(word: Column, edits: int) -> Column:
    """What is left of ``word`` without up to ``edits`` of its characters."""

    def without_one(text: Column) -> Column:
        return F.transform(_numbers(1, F.length(text)), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    level = all_levels = F.array(word)
    for _ in range(edits):
        level = F.array_distinct(F.flatten(F.transform(level, without_one)))
        all_levels = F.concat(all_levels, level)
    return F.array_distinct(all_levels)


def _piece_key(text: Column, length: Column, piece: Column, shift: Column | int, edits: int) -> Column:
    """Name of the part of ``text`` where an entry of ``length`` has its
    ``piece``, ``shift`` places further on."""
    start, end = (F.floor((piece + i) * length / (edits + 1)).cast("int") for i in (0, 1))
    at = start + shift
    inside = (at >= 0) & (at + end - start <= F.length(text))
    return F.when(inside, F.concat_ws("|", length, piece, F.substr(text, at + 1, end - start)))


def _entry_keys(entry: Column, edits: int) -> Column:
    pieces = F.transform(_numbers(0, edits), lambda p: _piece_key(entry, F.length(entry), p, 0, edits))
    return F.when(F.length(entry) <= SHORT, _remainders(entry, edits)).otherwise(pieces)


def _word_keys(word: Column, edits: int) -> Column:
    size, none = F.length(word), F.array().cast("array<string>")
    lengths = _numbers(F.greatest(size - edits, F.lit(SHORT + 1)), size + edits)
    pieces = F.flatten(
        F.transform(lengths, lambda n: F.flatten(F.transform(_numbers(0, edits), lambda p: F.transform(_numbers(-edits, edits), lambda s: _piece_key(word, n, p, s, edits)))))
    )
    short = F.when(size <= SHORT + edits, _remainders(word, edits)).otherwise(none)
    return F.array_distinct(F.array_compact(F.concat(short, pieces)))


def nearest_entries(words: DataFrame, vocabulary: DataFrame, max_edits: int = 2) -> DataFrame:
    """For every row of ``words`` (``word``, without repeats) the nearest entry of
    ``vocabulary`` (``entry``, ``weight``) as ``suggestion`` and its edit
    ``distance``; both null if none is within ``max_edits``.  Ties go to the greater
    weight, then to the first in code point order."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = vocabulary.repartition(tasks, "entry").select("entry", "weight", F.explode(_entry_keys(F.col("entry"), max_edits)).alias("key"))
    probes = words.repartition(tasks, "word").select("word", F.explode(_word_keys(F.col("word"), max_edits)).alias("key"))
    near = probes.join(index.hint("merge"), "key").withColumn("distance", F.levenshtein("word", "entry", max_edits)).where("distance >= 0")
    best = near.groupBy("word").agg(F.min(F.struct("distance", -F.col("weight"), "entry")).alias("best"))
    return words.join(best, "word", "left").select("word", F.col("best.entry").alias("suggestion"), F.col("best.distance").alias("distance"))
