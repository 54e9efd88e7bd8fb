"""Resampling, phrases and toxicity on small made-up rows, against plain Python or planted cases.

Insults in these texts are invented for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saaslens.llm import importance_resampling, language_mixture, toxicity
from saaslens.llm.sharding import shard_at

ODD = [None, "", " \n\t ", "x", "x", ".,;", "É é É"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text(rng, words, n):
    return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n"]) for _ in range(n))


@pytest.fixture
def texts():
    rng = random.Random(3)
    words = ["The", "of", "über", "Ç", "a-b", "x1", "don't", *(f"w{i}" for i in range(12))]
    return ODD + [_text(rng, words, rng.randint(1, 90)) for _ in range(150)] + ["w1 w2 w3 " * 3000]


def _features(text, max_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


@pytest.mark.parametrize("max_words", [1, 2])
def test_resampling_matches_plain_sums(spark, make_docs, texts, max_words):
    target = ["the w1 w2", None, "W1 ç of the", ""]
    found = [_features(t, max_words) for t in texts]
    corpus, wanted = sum((c for _, c in found), Counter()), sum((_features(t, max_words)[1] for t in target), Counter())
    in_corpus, in_target = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, (n_words, counts) in enumerate(found):
        gain = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * in_corpus / ((corpus[b] + 1) * in_target))) for b, n in counts.items())
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = gain // max(1, counts.total())
        rows.append([i, n_words, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None])
    enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(enough[:len(enough) * 30 // 100], 1):
        row[5] = rank
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    weighed = importance_resampling.weigh_documents(make_docs(texts), benchmark, max_words)
    drawn = importance_resampling.draw_documents(weighed, percent=30)
    assert drawn.columns == weighed.columns
    assert sorted(map(tuple, drawn.select("doc_id", "importance.*").collect())) == [tuple(r) for r in rows]


def test_resampling_of_nothing(spark, make_docs):
    empty = make_docs(["a"]).limit(0)
    assert importance_resampling.draw_documents(importance_resampling.weigh_documents(empty, empty)).count() == 0


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = "one two three " * 500
    whole = importance_resampling.count_features(text, 3)
    blocks = importance_resampling.word_blocks
    monkeypatch.setattr(importance_resampling, "word_blocks", lambda t: blocks(t, 50))
    cut = importance_resampling.count_features(text, 3)
    assert whole[0] == cut[0] == 1500 and (whole[1] == cut[1]).all()


def _phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(zip(*(words[i:] for i in range(k))))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] == a}
        ranked = sorted((-min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))[0], -a, " ".join(p).encode(), p)
                        for p, a in candidates.items() if p not in inside)
        for rank, (score, a, _, p) in enumerate(ranked[:top], 1):
            left, right = min((1000 * -a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))[2:]
            yield lang or "und", rank, " ".join(p), -a, left, right, totals[lang], -score


def test_network_gradients_match_differences():
    words = toxicity.Words.of([b"you utter fool", b"", b"what a fine day it is " * 9])
    windows, owner = words.windows()
    assert windows.shape[1] == toxicity.WINDOW and set(owner) == {0, 1, 2}
    model = toxicity.ToxicityNetwork.fresh()
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    labels, vectors = np.arange(len(windows)) % 2, model.word_vectors(words)

    def loss():
        odds, _ = model.forward(model.gates(vectors), windows)
        return np.log1p(np.exp(odds * (1 - 2 * labels))).mean()

    grads, vector_grads = model.gradients(vectors, windows, labels)
    for value, grad in [(vectors, vector_grads), *((model.weights[name], grad) for name, grad in grads.items())]:
        at = tuple(size // 2 for size in value.shape)
        kept, sides = value[at], []
        for step in (1e-4, -1e-4):
            value[at] = kept + step
            sides.append(loss())
        value[at] = kept
        assert grad[at] == pytest.approx((sides[0] - sides[1]) / 2e-4, abs=1e-5)


def test_toxic_documents_are_found(spark, make_docs):
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ta", "so", "vi", "del", "ron", "mus")]
    texts = [[rng.choice(plain) for _ in range(rng.randint(3, 200))] for _ in range(600)]
    toxic = [i % 3 == 0 for i in range(600)]
    for text, marked in zip(texts, toxic):
        for _ in range(2 * marked):
            text.insert(rng.randrange(len(text)), "Zurk" + rng.choice(plain))
    docs = make_docs([" ".join(t) for t in texts] + [None, "", "kata"])
    known = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 500] + [(None, 1), (9999, 0), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model)).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(500, 600)]) >= 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and max(scores[i] for i in (600, 601, 602)) < 0.5
    lone = toxicity.train(docs, known.where("toxic = 0"))
    assert {r[0] for r in docs.select(toxicity.toxicity(F.col("text"), lone)).collect()} == {0.0}


def test_texts_without_letters_have_no_language(make_docs):
    docs = make_docs(["½", "² ①", None, "12 !", "hello there you", "guten tag"], ["en", "en", "en", "en", "en", "de"])
    found = {r["doc_id"]: r["language"]["lang_pred"] for r in language_mixture.detect_documents(docs).select("doc_id", "language").collect()}
    assert [found[i] for i in range(4)] == ["und"] * 4 and found[4] != "und"


def test_no_shard_after_the_last(spark):
    for total in (10**9, 10**12, 10**14):
        ends = spark.createDataFrame([(0,), (total // 2,), (total - 1,)], "at long")
        assert [r[0] for r in ends.select(shard_at(F.col("at"), total, 40)).collect()] == [0, 20, 39]
