"""Toxicity scores from a small recurrent network that reads every text in overlapping windows.

A word enters with a learned vector of its own and with vectors of its character runs, so unseen forms
of a known insult are recognised. Gated recurrent units read each window forwards and backwards,
attention weighs the words, and a document is as toxic as its worst window. Labels mark whole
documents, so training goes on with the window that looks worst so far in each of them.

The network is trained in numpy on a bounded sample of labelled documents; scoring is spread over Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import byte_map, documents
from saaslens.sources.tables import read_table

WINDOW, STRIDE = 32, 24
# Length of the character runs, size of the hashed vector table, vector length, units per direction.
CHARACTERS, VECTORS, WIDTH, UNITS = 4, 1 << 16, 16, 8
# Documents of each label to train on, and the longest text among them, in bytes.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1000, 1 << 16
# Text bytes that are scored together.
GROUP_BYTES = 1 << 20

_WORDS = byte_map(True, lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)
_FACTOR = np.uint32(2654435761)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Words:
    """Texts as word numbers, with the vectors that make up each distinct word."""

    ids: np.ndarray
    sizes: np.ndarray
    parts: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> Words:
        """A text without words has one empty word."""
        split = pc.ascii_split_whitespace(pa.array([t.translate(_WORDS).strip() for t in texts], pa.binary()).cast(pa.string()))
        encoded = split.flatten().dictionary_encode()
        return Words(encoded.indices.to_numpy(), np.diff(split.offsets.to_numpy()), *_parts(encoded.dictionary.to_pylist()))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows, one row each with -1 behind the end of a text, and the text of each."""
        counts = 1 + np.maximum(0, -(-(self.sizes - WINDOW) // STRIDE))
        owner = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(self.sizes) - self.sizes
        inside = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        places = inside[:, None] + np.arange(WINDOW)
        found = self.ids[np.minimum(first[owner][:, None] + places, len(self.ids) - 1)]
        return np.where(places < self.sizes[owner][:, None], found, -1), owner


def _parts(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vector table for each word, behind each other, and where each word's rows start.

    The first row of a word stands for the whole word, the others for the character runs that begin
    one byte before each of its bytes; blanks around the word mark its ends.
    """
    data = np.frombuffer(b" " + " ".join(words).encode() + b" " * CHARACTERS, np.uint8).astype(np.uint32)
    n = len(data) - CHARACTERS
    starts = np.concatenate([[0], np.flatnonzero(data[1:n] == 0x20) + 1])
    lengths = np.diff(starts, append=n)
    runs, open_ = np.zeros(n, np.uint32), np.ones(n, bool)
    for step in range(CHARACTERS):
        byte = np.concatenate([[np.uint32(0x20)], data])[step:step + n]
        runs = (runs + np.where(open_, byte, np.uint32(0))) * _FACTOR
        runs ^= runs >> np.uint32(15)
        # What follows the blank behind a word belongs to the next one.
        open_ &= (byte != 0x20) | (step == 0)
    place = (np.arange(n) - np.repeat(starts, lengths)).astype(np.uint32)
    whole = np.add.reduceat((data[:n] + place * np.uint32(257)) * _FACTOR ^ (data[:n] << np.uint32(7)) * (place + np.uint32(3)), starts)
    runs[starts] = (whole ^ whole >> np.uint32(13)) * _FACTOR
    return (runs >> np.uint32(16)).astype(np.int64) % VECTORS, starts


@dataclass
class ToxicityNetwork:
    """Weights of the network, and the line that turns a document's worst window into log odds."""

    weights: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0
    constant: float | None = None
    squares: dict[str, np.ndarray] = field(default_factory=dict, repr=False)

    @staticmethod
    def fresh(seed: int = 7) -> ToxicityNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"vectors": (VECTORS, WIDTH), "attention": (2 * UNITS,), "output": (2 * UNITS,), "bias": (1,)}
        for way in ("forward", "backward"):
            shapes |= {f"{way}_in": (WIDTH, 3 * UNITS), f"{way}_state": (UNITS, 3 * UNITS), f"{way}_bias": (3 * UNITS,)}
        return ToxicityNetwork({name: (rng.normal(size=shape) * (0 if "bias" in name else 0.3)).astype(np.float32)
                                for name, shape in shapes.items()})

    def word_vectors(self, words: Words) -> np.ndarray:
        sizes = np.diff(words.starts, append=len(words.parts))
        return np.add.reduceat(self.weights["vectors"][words.parts], words.starts) / np.sqrt(sizes, dtype=np.float32)[:, None]

    def _read(self, gates: np.ndarray, filled: np.ndarray, state_weights: np.ndarray) -> tuple[np.ndarray, list]:
        """Run the units along the windows: all states, and what the way back needs."""
        state, states, steps = np.zeros((gates.shape[1], UNITS), np.float32), [], []
        for gate, on in zip(gates, filled[..., None]):
            from_state = state @ state_weights
            both = _sigmoid(gate[:, :2 * UNITS] + from_state[:, :2 * UNITS])
            keep, reset = both[:, :UNITS], both[:, UNITS:]
            new = np.tanh(gate[:, 2 * UNITS:] + reset * from_state[:, 2 * UNITS:])
            steps.append((state, keep, reset, new, from_state[:, 2 * UNITS:], on))
            state = np.where(on, new + keep * (state - new), state)
            states.append(state)
        return np.stack(states), steps

    def gates(self, vectors: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of both directions."""
        return [vectors @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in ("forward", "backward")]

    def forward(self, gates: list[np.ndarray], windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log odds of every window, and what the way back needs."""
        w, turned = self.weights, windows.T
        filled = turned >= 0
        ahead, ahead_steps = self._read(gates[0].take(turned, axis=0), filled, w["forward_state"])
        back, back_steps = self._read(gates[1].take(turned[::-1], axis=0), filled[::-1], w["backward_state"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        scores = np.where(filled, states @ w["attention"], -np.inf)
        shares = np.exp(scores - scores.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = (shares[..., None] * states).sum(axis=0)
        return pooled @ w["output"] + w["bias"], (states, shares, pooled, ahead_steps, back_steps)

    def _unread(self, grads: np.ndarray, steps: list, state_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gates and of the state weights from those of the states."""
        carried, gate_grads, weight_grads = np.zeros_like(grads[0]), [], np.zeros_like(state_weights)
        for grad, (before, keep, reset, new, from_state, on) in zip(grads[::-1], steps[::-1]):
            total = grad + carried
            inner = np.where(on, total, 0)
            d_new = inner * (1 - keep) * (1 - new * new)
            d_keep = inner * (before - new) * keep * (1 - keep)
            d_reset = d_new * from_state * reset * (1 - reset)
            gate_grads.append(np.concatenate([d_keep, d_reset, d_new], axis=1))
            to_state = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            weight_grads += before.T @ to_state
            carried = np.where(on, inner * keep, total) + to_state @ state_weights.T
        return np.stack(gate_grads[::-1]), weight_grads

    def gradients(self, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean logistic loss for the weights, and for the word vectors."""
        w = self.weights
        odds, (states, shares, pooled, ahead_steps, back_steps) = self.forward(self.gates(vectors), windows)
        error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        out = {"output": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["output"]
        d_shares = (states * d_pooled).sum(axis=2)
        d_scores = shares * (d_shares - (shares * d_shares).sum(axis=0))
        out["attention"] = np.einsum("tb,tbu->u", d_scores, states)
        d_states = shares[..., None] * d_pooled + d_scores[..., None] * w["attention"]
        d_vectors, turned = np.zeros_like(vectors), windows.T
        for way, part, steps, order in (("forward", d_states[..., :UNITS], ahead_steps, turned),
                                        ("backward", d_states[::-1, :, UNITS:], back_steps, turned[::-1])):
            gates, out[f"{way}_state"] = self._unread(part, steps, w[f"{way}_state"])
            by_word = np.zeros((len(vectors), 3 * UNITS), np.float32)
            np.add.at(by_word, order[order >= 0], gates[order >= 0])
            out[f"{way}_in"], out[f"{way}_bias"] = vectors.T @ by_word, by_word.sum(axis=0)
            d_vectors += by_word @ w[f"{way}_in"].T
        return out, d_vectors

    def learn(self, words: Words, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent with a step size per weight (the root of its summed squares)."""
        used, local = np.unique(windows, return_inverse=True)
        skipped = int(used[0] < 0)
        sizes = np.diff(words.starts, append=len(words.parts))[used[skipped:]]
        first = np.cumsum(sizes) - sizes
        parts = words.parts[np.repeat(words.starts[used[skipped:]] - first, sizes) + np.arange(sizes.sum())]
        part = Words(np.empty(0), np.empty(0), parts, first)
        grads, d_vectors = self.gradients(self.word_vectors(part), local.reshape(windows.shape) - skipped, labels)
        for name, grad in grads.items():
            self._step(name, slice(None), grad, rate)
        rows, where = np.unique(parts, return_inverse=True)
        row_grads = np.zeros((len(rows), WIDTH), np.float32)
        np.add.at(row_grads, where, np.repeat(d_vectors / np.sqrt(sizes, dtype=np.float32)[:, None], sizes, axis=0))
        self._step("vectors", rows, row_grads, rate)

    def _step(self, name: str, rows, grad: np.ndarray, rate: float) -> None:
        squares = self.squares.setdefault(name, np.full_like(self.weights[name], 1e-8))
        squares[rows] += grad * grad
        self.weights[name][rows] -= rate * grad / np.sqrt(squares[rows])

    def worst_windows(self, words: Words, batch: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """The highest log odds of each text, and the words of that window."""
        windows, owner = words.windows()
        gates = self.gates(self.word_vectors(words))
        odds = np.concatenate([self.forward(gates, windows[i:i + batch])[0] for i in range(0, len(windows), batch)])
        order = np.lexsort((odds, owner))
        last = np.flatnonzero(np.append(np.diff(owner[order]), 1))
        return odds[order][last], windows[order[last]]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        return _sigmoid(self.scale * self.worst_windows(Words.of(texts))[0].astype(float) + self.shift)


def fit(texts: list[bytes], labels: np.ndarray, share: float, rounds: int = 7, seed: int = 7) -> ToxicityNetwork:
    """Train on labelled texts; ``share`` is the share of label 1 among all labelled documents.

    A fifth of the texts is kept aside to set the line from odds to probabilities.
    """
    if not 0 < labels.sum() < len(labels):
        return ToxicityNetwork({}, constant=share)
    rng = np.random.default_rng(seed)
    aside = rng.permutation(len(texts)) % 5 == 0
    model, words, truth = ToxicityNetwork.fresh(seed), Words.of([t for t, out in zip(texts, aside) if not out]), labels[~aside]
    everywhere, owner = words.windows()
    for turn in range(rounds):
        chosen = rng.choice(len(owner), min(len(owner), 2 * len(truth)), replace=False)
        windows, expected = everywhere[chosen], truth[owner[chosen]]
        if turn > 1:
            # Of a toxic text only the worst window need be toxic; of the others none may be.
            windows = np.concatenate([model.worst_windows(words)[1], windows[expected == 0]])
            expected = np.concatenate([truth, expected[expected == 0]])
        for batch in np.array_split(rng.permutation(len(expected)), max(min(32, len(expected)), len(expected) // 128)):
            model.learn(words, windows[batch], expected[batch], rate=0.05)

    checked = aside if len(set(labels[aside])) == 2 else np.ones(len(texts), bool)
    odds = model.worst_windows(Words.of([t for t, use in zip(texts, checked) if use]))[0].astype(float)
    model.scale, model.shift = _line(odds, labels[checked])
    sampled = labels.mean()
    model.shift += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    model.squares = {}
    return model


def _line(odds: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method in short steps, pulled towards the odds themselves."""
    x, line = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(x @ line)
        slope = x.T @ (p - labels) + (line - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        line = line - step * min(1.0, 0.5 / np.abs(step).max(initial=1e-9))
    return max(0.1, float(line[0])), float(line[1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCUMENTS, max_bytes: int = SAMPLE_BYTES) -> ToxicityNetwork:
    """Fit the network to documents whose ``toxic`` label is known.

    At most ``per_label`` labelled ids of each kind are drawn by hash, and of their texts those of up to
    ``max_bytes`` are used; only these reach Spark's driver. Without both labels every text gets the
    share of label 1 as its score (0 without any label).
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
            .join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "toxic").collect())
    rows.sort()
    return fit([row["text"].encode() for row in rows], np.array([row["toxic"] for row in rows], np.float32), share)


def _groups(texts: pd.Series) -> Iterator[tuple[list[bytes], list[int]]]:
    """Texts in groups of bounded size, and the row of each; a very long text comes in overlapping pieces."""
    group: list[bytes] = []
    rows: list[int] = []
    size = 0
    for row, text in enumerate(texts):
        data, start = (text or "").encode(), 0
        while start >= 0:
            # A piece goes on behind the next one's start for longer than a window of usual words.
            cut = data.find(b" ", start + GROUP_BYTES)
            end = data.find(b" ", cut + WINDOW * 64) if cut >= 0 else -1
            group.append(data[start:end if end >= 0 else len(data)])
            rows.append(row)
            size += len(group[-1])
            start = cut if end >= 0 else -1
            if size >= GROUP_BYTES:
                yield group, rows
                group, rows, size = [], [], 0
    if group:
        yield group, rows


def toxicity(text: Column, model: ToxicityNetwork) -> Column:
    """Score of a text column, 0 to 1. Null and empty texts are scored as a text of one empty word."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = np.zeros(len(texts))
        for group, rows in _groups(texts):
            np.maximum.at(scores, rows, shared.value.score(group))
        return pd.Series(scores)

    return score.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents that training leaves out, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
