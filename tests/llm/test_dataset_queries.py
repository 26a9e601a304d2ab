"""Source mixing, dataset manifest and resampling on small made-up tables,
compared with plain Python over the same rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import mixing, queries, resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TO_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_documents(n=400):
    rng = random.Random(3)
    words = ["Sea", "tide", "ÉTÉ", "naïve", "日本", "x", "2024", "long" * 30, "don't", "a-b", "\x1c"]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", ", ", " "]) for _ in range(rng.choice([1, 15, 25, 60])))
        rows.append((i, text, rng.choice(["en", None, ""]), rng.choice(["main"] * 5 + ["b", "Ä", "", None]), len(text)))
    rows += [(n, None, None, None, None), (n + 1, "", "en", "b", 0), (n + 2, " \n", "en", "alone", 2), (n + 3, "words " * 5000, "en", "b", 30000)]
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder with ``documents`` (a column more than needed) and ``benchmark``."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(made_up_documents(), SCHEMA).withColumn("party", F.lit("x")).repartition(3).write.parquet(f"{path}/documents.parquet")
    target = [(1, "tide tide sea 2024"), (2, None), (3, "日本 sea")]
    spark.createDataFrame(target, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("query", [queries.source_mix, queries.dataset_manifest, queries.benchmark_like_documents])
def test_empty_tables(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_mix_reaches_its_targets(spark, tables):
    got = {r.doc_id: r for r in queries.source_mix(spark, tables).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in made_up_documents()}
    source = {i: s for i, _, _, s, _ in made_up_documents()}
    sizes, taken = Counter(), Counter()
    for i, n in size.items():
        sizes[source[i]] += n
        taken[source[i]] += got[i].taken
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, total = dict.fromkeys(sizes, 0.0), sum(sizes.values())
    full = set()
    while True:
        free = total - sum(3 * sizes[s] for s in full)
        level = free / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and weight[s] * level >= 3 * sizes[s]}
        if not over:
            break
        full |= over
    target = {s: 3 * sizes[s] if s in full else weight[s] * level for s in sizes}
    assert full and len(got) == len(size)
    for i, r in got.items():
        assert (r["size"], r.source_size) == (size[i], sizes[source[i]])
        assert r.target == pytest.approx(target[source[i]])
        assert 0 <= r.taken <= 3 * r["size"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 16
    assert {r.doc_id: r.taken for r in queries.source_mix(spark, tables).collect()} == {i: r.taken for i, r in got.items()}


def test_seats_equal_one_by_one_apportionment(spark):
    rng = random.Random(5)
    houses = {h: ([rng.choice([0, 1, 7, rng.randint(1, 10**6)]) for _ in range(rng.randint(1, 30))], rng.randint(0, 300)) for h in range(12)}
    rows = [(str(h), p, v, seats) for h, (votes, seats) in houses.items() for p, v in enumerate(votes)]
    df = spark.createDataFrame(rows, "house string, party long, votes long, seats long")
    got = {(int(r.house), r.party): r.quota for r in mixing.apportion(df).collect()}
    for h, (votes, seats) in houses.items():
        won = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            won[max(range(len(votes)), key=lambda p: (votes[p] / (2 * won[p] + 1), -p))] += 1
        assert won == [got.get((h, p), 0) for p in range(len(votes))]


def test_many_shards_and_mixed_texts(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    weights = spark.createDataFrame([("main", 3), ("b", 1), (None, 1), ("unused", 9)], "source string, weight int")
    taken = mixing.mix(documents, weights, shard_words=500).cache()
    sums = {r.source: r for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert sums["Ä"].taken == 0 and all(abs(r.taken - r.target) <= 0.02 * r.target + 16 for r in sums.values())
    texts = defaultdict(list)
    for r in mixing.mixed_texts(documents, taken).orderBy("copy").collect():
        texts[r.doc_id].append(r.text)
    whole = {r.doc_id: r.text for r in documents.collect()}
    for r in taken.collect():
        mine = texts[r.doc_id]
        assert sum(len(re.findall(mixing.WORD, t)) for t in mine) == r.taken
        assert all(t == whole[r.doc_id] for t in mine[:-1]) and all(whole[r.doc_id].startswith(t) for t in mine)


def joined_digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_of(nodes):
    """Top of a tree and, for each node, its siblings level by level."""
    paths, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, below = [], []
        for s in range(0, len(nodes), 16):
            run = nodes[s : s + 16]
            for j in range(len(run)):
                for leaf in own[s + j]:
                    paths[leaf].append((run[:j], run[j + 1 :]))
            above.append(joined_digest(run))
            below.append([leaf for o in own[s : s + 16] for leaf in o])
        nodes, own = above, below
    return nodes[0], paths


def manifest_of(rows):
    def leaf(i, text, lang, source, n_chars):
        return joined_digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text))

    groups = defaultdict(list)
    for i, text, *rest in rows:
        changed = text.translate(TO_SMALL) if text and zlib.crc32(str(i).encode()) % 5 == 0 else text
        groups[rest[1]].append((i, leaf(i, text, *rest), leaf(i, changed, *rest)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_of([leaf for _, leaf, _ in sorted(groups[s])]) for s in order]
    root, ways = tree_of([top for top, _ in trees])
    found = set()
    for s, (subroot, paths), way in zip(order, trees, ways):
        for (i, original, node), path in zip(sorted(groups[s]), paths):
            for before, after in path + way:
                node = joined_digest([*before, node, *after])
            proof = joined_digest(h for before, after in path + way for h in before + after)
            found.add((i, original, subroot, root, proof, node, node == root))
    return found


def test_manifest(spark, tables):
    got = queries.dataset_manifest(spark, tables).collect()
    assert len(got) == len(made_up_documents()) and {tuple(r) for r in got} == manifest_of(made_up_documents())
    assert {r.verified for r in got} == {True, False}


def test_manifest_of_a_tree_with_several_superblocks(spark, tmp_path):
    rows = [(i, f"A{i}", None, "large" if i % 5 else f"s{i % 100}", None) for i in range(11000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert {tuple(r) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()} == manifest_of(rows)


def features_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_SMALL))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % 10000 for run in runs], len(words)


def test_resampling(spark, tables):
    documents = {i: features_of(text) for i, text, *_ in made_up_documents()}
    s = Counter(b for buckets, _ in documents.values() for b in buckets)
    t = Counter(b for text in ("tide tide sea 2024", "日本 sea") for b in features_of(text)[0])
    s_all, t_all = s.total() + 10000, t.total() + 10000
    want = {}
    for i, (buckets, words) in documents.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in want if documents[i][1] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(fit[: 5 * len(fit) // 100], 1):
        want[i][3] = rank
    got = {r.doc_id: list(r)[1:] for r in queries.benchmark_like_documents(spark, tables).collect()}
    assert got == want


def test_checksums_of_rows():
    rng = np.random.default_rng(1)
    for length in (1, 2, 9, 40):
        rows = rng.integers(0, 256, (50, length), dtype=np.uint8)
        assert resampling.crc32_rows(rows).tolist() == [zlib.crc32(r.tobytes()) for r in rows]
