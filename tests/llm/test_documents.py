"""Near-duplicates, benchmark leaks, secrets, archives, chat views, vector
search and the pipeline, on small made-up rows against brute force."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import contamination, cover_tree, order_minhash, secret_scan, warc


def text_of(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = text_of(rng, 80)
    edited = base.replace(base.split()[40], "changed inserted")
    shuffled = " ".join(reversed(base.split()))
    rows = [(5, base), (3, base), (9, edited), (4, shuffled), (7, None), (8, None), (1, "a b"), (2, "a b"), (None, base), (10, ""), (5, base)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1))
    got = {(r.doc_id, r.class_id) for r in order_minhash.near_duplicates(df).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (None, 3), (4, 4), (7, 7), (8, 8), (1, 1), (2, 1), (10, 10)}
    kept = order_minhash.drop_near_duplicates(df).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4, 7, 8, 10]
    same = order_minhash.drop_near_duplicates(df.where("doc_id = 5"))
    assert same.count() == 1 and same.columns == df.columns
    assert order_minhash.drop_near_duplicates(df.where("false")).count() == 0


def test_near_duplicates_of_a_base_and_in_a_chain(spark):
    rng = random.Random(6)

    def edited(words, places):
        return [f"new{rng.randint(0, 10**9)}" if i in places else w for i, w in enumerate(words)]

    base, version = text_of(rng, 200).split(), text_of(rng, 200).split()
    star = [base]
    for _ in range(60):  # within 0.8 of the base, but not of each other
        at = rng.randint(0, 165)
        star.append(edited(base, range(at, at + 35)))
    chain = [version]
    for i in range(20):  # within 0.8 of the next versions only
        chain.append(version := edited(version, range(i * 25 % 200, i * 25 % 200 + 25)))
    texts = star + chain
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(df).collect()}
    assert got == {i: 0 if i < len(star) else len(star) for i in range(len(texts))}


def test_edits_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        a, b = ([rng.randint(1, 3) for _ in range(rng.randint(0, 9))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        most = rng.randint(0, 6)
        found = order_minhash.edits_within(np.array(a, np.uint32), np.array(b, np.uint32), most)
        assert found == (row[-1] if row[-1] <= most else None)


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    items = [text_of(rng, n) for n in (5, 12, 40)] + ["too short"]
    half = " ".join(items[2].split()[:20])
    texts = [text_of(rng, 3000) + " " + items[0].upper() + "! " + text_of(rng, 10), items[1].replace(" ", ", "), half, items[3], None, "", text_of(rng, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1, texts[1])], "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(0, items[0]), (8, items[1]), (9, None)], "item_id long, text string")
    found = contamination.find_leaks(docs, bench)
    assert {(r.doc_id, r.item_id, r.containment) for r in found.collect()} == {(0, 0, 1.0), (1, 1, 1.0), (1, 8, 1.0)}
    assert sorted(r.doc_id for r in contamination.remove_leaks(docs, bench).collect()) == [2, 3, 4, 5, 6]
    assert contamination.find_leaks(docs, bench.where("false")).count() == 0


def der(tag, body):
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x81" + bytes([size])) + body


def test_secrets(spark):
    # Keys and tokens made up for this test; none opens anything.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, b"\xab\xcd" * 10) for _ in range(8)))
    pem = "\n".join(base64.b64encode(key).decode()[i : i + 64] for i in range(0, 400, 64)).strip()
    head = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    text = f"é MAIN\nPassword = 'abcdefghijkl' token=short AKIA{'A' * 14} {'0a' * 8}\n{pem}\n{head}.eyJhIjoxfQ.c2ln eyJub3QganNvbg.abc.def {key.hex().upper()}"
    found = secret_scan.find(text)
    assert [k for k, _, _ in found] == ["assign", "access", "hex", "der", "jwt", "der"]
    assert text[found[3][1] : found[3][2]] == pem
    assert secret_scan.private_key_length(key[:-1]) == 0
    df = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "clean")], "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in secret_scan.scan(df, "doc_id").collect()} == {1: 6, 2: 0, 3: 0, 4: 0}
    clean = {r.doc_id: r.text for r in secret_scan.redact(df).collect()}
    assert clean[1].count(secret_scan.REDACTED) == 6 and (clean[2], clean[3], clean[4]) == (None, "", "clean")


def test_keys_in_escaped_indented_and_longer_text():
    # Keys made up for this test; none opens anything.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, b"\xab\xcd" * 10) for _ in range(8)))
    field = lambda body: len(body).to_bytes(4) + body
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"\7" * 51) + field(b"\5" * 90)
    for kind, data in (("der", key), ("ssh", ssh)):
        digits = base64.b64encode(data).decode()
        for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n" + " " * 40):
            body = gap.join(digits[i : i + 64] for i in range(0, len(digits), 64))
            text = f"key: -----BEGIN-----{gap}{body}{gap}-----END-----"
            (found,) = [x for x in secret_scan.find(text) if x[0] in ("der", "ssh")]
            assert found[0] == kind and text[found[1] : found[2]].rstrip("\r\n") == body
    text = "30FF30" + key.hex().upper() + "30" * 40
    assert [x for x in secret_scan.find(text) if x[0] == "der"] == [("der", 6, 6 + 2 * len(key))]


def test_ends_of_ssh_keys_and_token_headers_with_white_space():
    # Keys and tokens made up for this test; none opens anything.
    field = lambda body: len(body).to_bytes(4) + body
    public = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4) + field(b"\7" * 51)
    digits = base64.b64encode(public + field(b"\5" * 90)).decode()
    for after in ("\nNextWord stays", "\n-----END-----", ""):
        assert secret_scan.find(digits + after) == [("ssh", 0, len(digits))]
    assert secret_scan.find(base64.b64encode(public).decode() + "\n" + "Word" * 5) == []
    for header in ('{ "alg":"HS256"}', '{\n"alg":"HS256"}', '{\t"alg":"HS256"}'):
        token = base64.urlsafe_b64encode(header.encode()).decode().rstrip("=") + ".eyJhIjoxfQ.c2ln"
        assert secret_scan.find(f"a {token} b") == [("jwt", 2, 2 + len(token))]


def test_archives_round_trip(spark, tmp_path):
    html = ["x" * 2500, "x" * 2500, None, "a\r\n\r\nWARC/1.1\r\nb\n" * 300, "", "\n", "é\n" * 3000, "small", "small", "ends in WARC/1.1"]
    pages = spark.createDataFrame([(i, "http://a/é b\n", h) for i, h in enumerate(html)] + [(None, None, "y")], "page_id long, url string, html string")
    warc.write(pages, f"{tmp_path}/warc", chunk_chars=1000)
    chunks = warc.read(spark, f"{tmp_path}/warc", chunk_bytes=700).collect()
    for i, text in enumerate(html):
        own = sorted((c for c in chunks if c.record_id == i), key=lambda c: c.chunk)
        payload, last = (text or "").encode(), own[-1]
        assert last.is_last and last.intact and last.payload_bytes == len(payload)
        assert last.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (last.record_type, last.refers_to) == (("revisit", 1) if i == 0 else ("response", None))
        assert i == 0 or b"".join(c.data or b"" for c in own) == payload
    assert len(chunks) > len(html) and sum(c.record_id is None for c in chunks) == 1


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(400, 6)), 1)
    vectors[100:200] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    odd = spark.createDataFrame([(900, None), (901, [None, 1.0]), (902, [float("nan")]), (None, [1.0]), (0, vectors[0].tolist())], df.schema)
    got = {tuple(r) for r in cover_tree.top_k(df.union(odd), F.col("vec_id") % 50 == 0, k=5, data_block=90, query_block=3).collect()}
    whole = np.floor(vectors * 1024)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert got == want


def test_vector_search_skips_far_clusters(spark, monkeypatch):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(40, 16))
    vectors = np.floor(1024 * (middles / np.linalg.norm(middles, axis=1)[:, None])[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * 10)
    data, queries = cover_tree.build(np.arange(4000), vectors), cover_tree.build(np.arange(0, 4000, 20), vectors[::20], cover_tree.QUERY_LEAF)
    scored, scores = [], cover_tree._scores
    monkeypatch.setattr(cover_tree, "_scores", lambda a, b, fits: scored.append(len(a) * len(b)) or scores(a, b, fits))
    query, vec, score = cover_tree.search(queries, data, 10)
    assert sum(scored) < 0.2 * 200 * 4000
    pairs = set(zip(query.tolist(), vec.tolist()))
    assert len(pairs) == len(query)
    for q in range(0, 4000, 20):
        every = np.delete(vectors @ vectors[q], q)
        assert sorted(score[query == q])[-10:] == sorted(every)[-10:]

    monkeypatch.undo()
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = cover_tree.top_k(df, F.col("vec_id") % 20 == 0, scale=1, data_block=200, query_block=30).collect()
    assert len(got) == 2000
    for row in got:
        best = [i for i in np.lexsort((np.arange(4000), -(vectors @ vectors[row.query_id]))) if i != row.query_id]
        assert row.vec_id == best[row["rank"] - 1]


def test_vector_search_without_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cover_tree.top_k(none, F.col("vec_id") % 2 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0]), (1, []), (1, [])], none.schema)
    assert [tuple(r) for r in cover_tree.top_k(alone, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0)]


def test_pipeline_keeps_columns_and_clean_documents(spark, sf_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").where("doc_id < 120").withColumns({c: F.lit(1) for c in ("score", "_score", "lang_pred", "_class", "item")})
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, sf_dir)
        assert after.columns == docs.columns
        left = after
    assert 90 < left.count() <= 120
