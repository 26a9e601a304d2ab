"""Language identification, quality, language model and BPE: held-out accuracy,
brute force and exact round trips.  All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import bpe, language_id, language_model, quality

WORDS = {"en": "the house and with that from they have".split(), "de": "das haus und mit dass von sie haben".split()}
ODD = [None, "", " \n", "...123", "word"]


def sentence(rng, lang, n=12):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, 0.5) for i, lang in enumerate(["en", "de"] * 40)]
    df = spark.createDataFrame(rows, "id long, text string, lang string, score double")
    model = language_id.train(df.where("id < 60"))
    got = {r.id: r for r in language_id.predict(df, model, ["id", "score"]).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang, _ in rows)
    odd = spark.createDataFrame(list(enumerate(ODD)), "id long, text string")
    assert [r.lang_pred for r in language_id.predict(odd, model, ["id"]).sort("id").collect()][:4] == ["und"] * 4
    nothing = language_id.train(df.where("false"))
    assert {r.lang_pred for r in language_id.predict(df, nothing, ["id"]).collect()} == {"und"}
    assert language_id.predict(df.where("false"), model, ["id"]).count() == 0


def test_long_text_is_read_whole():
    model = language_id.LanguageModel(["a", "b"], 12, np.random.default_rng(0).normal(size=(3 * 4096 + 1, 2)), np.zeros(2))
    model.log_probs[-1] = 0
    short = "some words here "
    one = language_id.log_likelihoods(model, [short])[0]
    assert np.allclose(language_id.log_likelihoods(model, [short * 40_000])[0], one * 40_000)


def test_quality(spark):
    rng = random.Random(2)
    good = [(sentence(rng, "en"), 1) for _ in range(60)]
    bad = [("buy now !!! " * rng.randint(2, 5) + sentence(rng, "en", 3), 0) for _ in range(60)]
    df = spark.createDataFrame(good + bad, "text string, quality int").selectExpr("monotonically_increasing_id() id", "*")
    model = quality.train(df.where("id % 4 != 0"), max_chars=1_000_000)
    got = {r.id: r.score for r in quality.score(df, model, "id").collect()}
    assert all((got[r.id] >= 0.5) == (r.quality == 1) for r in df.where("id % 4 = 0").collect())
    assert all(0 <= s <= 1 for s in quality.probabilities(model, ODD))
    assert quality.train(df.where("false")).prior == 0.5


def test_word_counts_and_log_probabilities(spark):
    rng = random.Random(3)
    texts = [*(sentence(rng, "en") for _ in range(30)), "Unseen WORD\x0bthe É é", *ODD]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    model = language_model.train(df.where("id < 30"), size=8, lanes=4)
    counts = Counter(w for t in texts[:30] for w in [*language_model.words(t), b""])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    for r in language_model.score(df, model, "id").collect():
        tokens = [*language_model.words(texts[r.id]), b""]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.score < 0


def test_network_learns_from_all_texts(spark, monkeypatch):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{(k + j) % 12}" for j in range(60)) for k in rng.integers(0, 12, 600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "id long, text string").repartition(4)
    held_out = spark.createDataFrame([(0, texts[0])], "id long, text string")

    def score():
        return language_model.score(held_out, language_model.train(df, size=8, max_chars=2000), "id").first().score

    with_all = score()
    monkeypatch.setattr(language_model, "learn_from_all", lambda documents, text, head, net, seen: net)
    assert with_all > score() + 0.3


def test_network_gradients_and_windows():
    rng = np.random.default_rng(0)
    net = language_model._new_network(np.array([9.0, 8, 7, 3, 2, 1, 5]), 4, 3, rng)
    for name in ("inputs", "gates", "class_out", "class_bias", "word_out", "word_bias"):
        setattr(net, name, rng.normal(0, 0.5, getattr(net, name).shape))
    tokens = rng.integers(0, 7, (5, 3))
    texts = [column.copy() for column in tokens.T]
    _, grads = language_model._backpropagate(net, tokens, np.zeros(tokens.shape, bool), np.zeros((3, 4)))
    for name, grad in grads.items():
        weights, at = getattr(net, name), tuple(rng.integers(0, d) for d in getattr(net, name).shape)
        old, losses = weights[at], []
        for shift in (1e-3, -1e-3):
            weights[at] = old + shift
            losses.append(-language_model.text_log_probs(net, texts).sum())
        weights[at] = old
        assert abs((losses[0] - losses[1]) / 2e-3 - grad[at]) < 1e-3
    long = rng.integers(0, 7, 70_000)
    alone = language_model.text_log_probs(net, [long])
    assert np.allclose(language_model.text_log_probs(net, [long[:5], long, long[:1]])[1], alone)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_bpe_equals_the_library(spark, name):
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library = Tokenizer.from_str(definition)
    rng = random.Random(4)
    parts = [*"aAbé .'\n\t　́<|>1٣ßİ\x1c\x85", "'s", "'ve", "<|endoftext|>", " ́", " word", "  the"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(3000)] + [" the word" * 3000, "x" * 5000, *ODD]
    encoder = bpe.ReusingEncoder(definition)
    for _ in range(2):  # from the library, then from memory
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    df = spark.createDataFrame(list(enumerate(texts[-8:])), "id long, text string")
    for row in bpe.decode(bpe.encode(df, definition, "id"), definition).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_memory_stays_bounded_in_large_scripts(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBER_JOINS", 500)
    monkeypatch.setattr(bpe, "REMEMBER_CHARS", 2000)
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library, encoder, rng = Tokenizer.from_str(definition), bpe.ReusingEncoder(definition), random.Random(9)
    for _ in range(40):
        text = " ".join("".join(chr(rng.randint(0xAC00, 0xD7A3)) for _ in range(3)) for _ in range(100))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.join_kinds) < 700
        assert sum(map(len, [*encoder.runs, *encoder.older_runs])) < 6000
