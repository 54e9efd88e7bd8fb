"""Find secrets in text: fixed patterns, and a linear-chain conditional random field beyond them.

The field tags every token of a sentence as the begin or inside of a secret or as outside, from its
shape, the words around it and properties of the whole text. It learns from texts in which the patterns
find secrets; it then also tags secrets whose wording the patterns do not know. What a token adds to the
scores is computed once per distinct token, and Viterbi decodes all sentences of a batch together.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import documents, settle

# Known secret formats, in the order in which spans with equal starts are listed.
PATTERNS = {
    "assign": re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_ASSIGNED_CHARS = 6
LEARNED = "learned"
KINDS = [*PATTERNS, LEARNED]

HEX = frozenset("0123456789abcdef")
FEATURES = 1 << 14
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FORBIDDEN = -1e4
# A longer sentence gives several examples to learn from, cut at blanks.
EXAMPLE_CHARS = 2_000
# Texts are scanned in groups of about so many characters, and so many distinct tokens are remembered.
GROUP_CHARS = 2_000_000
MAX_VOCABULARY = 500_000
SPAN = "array<struct<kind: string, first: int, last: int>>"

_DIGIT = re.compile(r"[0-9]")
_END = r"\n|[.!?]+(?=\s)"
_SENTENCE_END = re.compile(_END)
_TOKEN = re.compile(rf"""{_END}|[\w+/.~$-]*[\w+/~$-]=*|[=:@"']""")
MIN_OPAQUE_CHARS = 12

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) of the fixed patterns, leftmost and non-overlapping per kind."""
    spans = []
    if "=" in text or ":" in text:
        spans = [("assign", m.start(), m.end()) for m in PATTERNS["assign"].finditer(text)
                 if len(m.group(1)) >= MIN_ASSIGNED_CHARS]
    for kind in ("access", "hex"):
        spans.extend((kind, m.start(), m.end()) for m in PATTERNS[kind].finditer(text))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def is_opaque(token: str) -> bool:
    return len(token) >= MIN_OPAQUE_CHARS and _DIGIT.search(token) is not None


@lru_cache(200_000)
def _hashed(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % FEATURES


@lru_cache(200_000)
def _form_features(size: int, classes: tuple[bool, ...], digits: int, distinct: int, turns: int, is_hex: bool, dotted: bool) -> list[int]:
    names = ["bias", f"length {min(size, 64) // 8 if size > 15 else -size}", f"classes {classes}", f"classes {classes} {min(size, 32) // 6}",
             f"digits {digits}", f"distinct {distinct}", f"turns {turns}", f"hex {is_hex} {min(size, 32) // 8}", f"dots {dotted}"]
    return [_hashed(name) for name in names]


def shape_features(token: str) -> list[int]:
    """Hashed features of a token by itself, equally many for every token."""
    size, lowered = len(token), token.lower()
    digits, lower = sum(map(str.isdigit, token)), sum(map(str.islower, token))
    upper = sum(map(str.isupper, token)) if digits + lower < size else 0
    turns = sum(a.isdigit() != b.isdigit() for a, b in pairwise(token)) if 0 < digits < size else 0
    form = _form_features(min(size, 64), (digits > 0, lower > 0, upper > 0, size > digits + lower + upper), 4 * digits // size,
                          8 * len(set(token)) // size, min(turns, 5), HEX.issuperset(lowered), token.count(".") > 1)
    return [*form, zlib.crc32(b"digits" if digits else b"word " + lowered.encode("utf-8", "replace")) % FEATURES]


def text_features(crowded: bool, size: int) -> list[int]:
    """Hashed features of a whole text: whether it holds many opaque tokens, and whether it is long."""
    return [_hashed(f"crowded {crowded}"), _hashed(f"long {size > 10_000}")]


def is_crowded(n_opaque: int) -> bool:
    return n_opaque > 20


def sentence_features(tokens: list[str], whole: list[int], wording: bool = True) -> list[list[int]]:
    """Features of every token: its shape, three words before it, one after it, and those of the text."""
    rows = []
    for i, token in enumerate(tokens):
        around = [_hashed(f"before {t.lower()}") for t in tokens[max(0, i - 3):i]]
        around += [_hashed(f"after {t.lower()}") for t in tokens[i + 1:i + 2]]
        rows.append(shape_features(token) + whole + (around if wording else []))
    return rows


@dataclass
class SecretField:
    """Weights of the field: features by tag, and transitions between tags."""

    weights: np.ndarray
    moves: np.ndarray
    vocabulary: dict[str, int] = field(default_factory=dict, repr=False)
    tables: list[np.ndarray] = field(default_factory=list, repr=False)

    @classmethod
    def empty(cls) -> SecretField:
        moves = np.zeros((3, 3))
        moves[OUTSIDE, INSIDE] = FORBIDDEN
        return cls(np.zeros((FEATURES, 3)), moves)

    def surely_outside(self, scores: np.ndarray) -> np.ndarray:
        """Tokens that no best tagging has inside a secret, whatever its other tags are.

        Taking such a token out of a secret changes at most two transitions, or three where the token after it
        becomes the begin of a secret; its own scores outweigh the worst of these changes.
        """
        moves, parts = self.moves, (BEGIN, INSIDE)
        enter = min(moves[a, OUTSIDE] - moves[a, x] for a in range(3) for x in parts if (a, x) != (OUTSIDE, INSIDE))
        leave = min(moves[OUTSIDE, b] - moves[x, b] for b in (OUTSIDE, BEGIN) for x in parts)
        split = min(moves[OUTSIDE, BEGIN] - moves[x, INSIDE] for x in parts) + min(0.0, (moves[BEGIN] - moves[INSIDE]).min())
        after = np.full(len(scores), min(0.0, leave))
        after[:-1] = np.minimum(after[:-1], split + scores[1:, BEGIN] - scores[1:, INSIDE])
        return scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) + min(0.0, enter) + after > 1e-9

    def decode(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The best tags (Viterbi) of all sentences; ``scores`` has their tokens one after the other.

        Sentences have any length. They fall apart at tokens that are surely outside, and only the runs
        between these are decoded, with the transitions from and to their neighbours.
        """
        tags = np.zeros(len(scores), dtype=np.int8)
        open_tokens = ~self.surely_outside(scores)
        first = np.zeros(len(scores) + 1, dtype=bool)
        first[starts] = first[-1] = True
        begins = open_tokens.copy()
        begins[1:] &= first[1:-1] | ~open_tokens[:-1]
        ends = open_tokens.copy()
        ends[:-1] &= first[1:-1] | ~open_tokens[1:]
        starts, lasts = np.flatnonzero(begins), np.flatnonzero(ends)
        if not len(starts):
            return tags
        scores = scores.copy()
        scores[starts] += np.where(first[starts][:, None], [0, 0, FORBIDDEN], self.moves[OUTSIDE])
        scores[lasts] += np.where(first[lasts + 1][:, None], 0, self.moves[:, OUTSIDE])
        sizes = lasts - starts + 1
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        best = scores[starts]
        back = []
        for t in range(1, len(active)):
            n = active[t]
            paths = best[:n, :, None] + self.moves
            back.append(paths.argmax(axis=1).astype(np.int8))
            best[:n] = paths.max(axis=1) + scores[starts[:n] + t]
        now = best.argmax(axis=1)
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            tags[starts[:n] + t] = now[:n]
            if t:
                now[:n] = back[t - 1][np.arange(n), now[:n]]
        return tags

    def _gradient(self, scores: np.ndarray, tags: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the likelihood by token scores and by transitions (forward-backward), for
        sentences padded to one length: scores (sentence, token, tag), tags and mask (sentence, token)."""
        length = scores.shape[1]
        forward, backward = scores.copy(), np.zeros_like(scores)
        forward[:, 0, INSIDE] += FORBIDDEN
        for t in range(1, length):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1) + scores[:, t]
            forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        by_score = (np.eye(3)[tags] - np.exp(forward + backward - total)) * mask[:, :, None]
        pairs = np.exp(forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None, :] - total[..., None])
        by_move = -(pairs * mask[:, 1:, None, None]).sum(axis=(0, 1))
        np.add.at(by_move, (tags[:, :-1][mask[:, 1:]], tags[:, 1:][mask[:, 1:]]), 1)
        return by_score, by_move

    def fit(self, sentences: list[tuple[list[list[int]], list[int]]], epochs: int = 12, rate: float = 0.3, group: int = 32) -> SecretField:
        """Maximise the conditional likelihood of the tagged sentences by adaptive gradient steps."""
        seen, seen_moves = np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1e-2)
        order = np.random.default_rng(5)
        for _ in range(epochs):
            shuffled = order.permutation(len(sentences))
            for chosen in (shuffled[i:i + group] for i in range(0, len(sentences), group)):
                sizes = np.array([len(sentences[k][1]) for k in chosen])
                mask = np.arange(sizes.max()) < sizes[:, None]
                tags = np.zeros(mask.shape, dtype=int)
                tags[mask] = np.concatenate([sentences[k][1] for k in chosen])
                rows = [f for k in chosen for f in sentences[k][0]]
                owner, flat = np.repeat(np.arange(len(rows)), [len(f) for f in rows]), np.concatenate(rows)
                sums = np.zeros((len(rows), 3))
                np.add.at(sums, owner, self.weights[flat])
                scores = np.zeros((*mask.shape, 3))
                scores[mask] = sums
                by_score, by_move = self._gradient(scores, tags, mask)
                used, places = np.unique(flat, return_inverse=True)
                step = np.zeros((len(used), 3))
                np.add.at(step, places, by_score[mask][owner])
                seen[used] += step ** 2
                self.weights[used] += rate * step / np.sqrt(seen[used]) - 1e-5 * self.weights[used]
                seen_moves += by_move ** 2
                self.moves += np.where(self.moves > FORBIDDEN / 2, rate * by_move / np.sqrt(seen_moves), 0)
        return self

    def _ids(self, tokens: list[str]) -> np.ndarray:
        """Numbers of tokens; what a new one adds to the scores, by itself and as a neighbour, goes to the tables."""
        if not self.tables or len(self.vocabulary) > MAX_VOCABULARY:
            self.vocabulary, self.tables = {}, [np.zeros((1, 3)), np.zeros((1, 3)), np.zeros((1, 3)),
                                                np.zeros(1, dtype=bool), np.zeros(1, dtype=bool)]
        known = self.vocabulary
        new = [t for t in dict.fromkeys(tokens) if t not in known]
        if new:
            known.update(zip(new, range(len(self.tables[0]), len(self.tables[0]) + len(new))))
            added = [self.weights[np.array([shape_features(t) for t in new])].sum(axis=1),
                     self.weights[[_hashed(f"before {t.lower()}") for t in new]],
                     self.weights[[_hashed(f"after {t.lower()}") for t in new]],
                     np.array([is_opaque(t) for t in new]),
                     np.array([t == "\n" or not t.strip(".!?") for t in new])]
            self.tables = [np.concatenate(pair) for pair in zip(self.tables, added)]
        return np.fromiter(map(known.__getitem__, tokens), dtype=np.int64, count=len(tokens))

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """The tags of all tokens of each text."""
        found = [_TOKEN.findall(text) for text in texts]
        counts = np.array([len(tokens) for tokens in found])
        if not counts.sum():
            return [np.zeros(0, dtype=np.int8) for _ in texts]
        ids = self._ids([t for tokens in found for t in tokens])
        shapes, before, after, opaque, ends = self.tables
        owner = np.repeat(np.arange(len(texts)), counts)
        crowded = is_crowded(np.bincount(owner, opaque[ids], len(texts)))
        whole = np.array([self.weights[text_features(bool(c), len(t))].sum(axis=0) for c, t in zip(crowded, texts)])

        first = np.ones(len(ids), dtype=bool)
        first[1:] = ends[ids[:-1]] | (owner[1:] != owner[:-1])
        sentence = np.cumsum(first) - 1
        scores = shapes[ids] + whole[owner]
        for gap in (1, 2, 3):
            scores[gap:] += before[np.where(sentence[gap:] == sentence[:-gap], ids[:-gap], 0)]
        scores[:-1] += after[np.where(sentence[1:] == sentence[:-1], ids[1:], 0)]
        tags = self.decode(scores, np.flatnonzero(first))
        return np.split(tags, np.cumsum(counts)[:-1])


def sentences_of(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence or line, its end mark included."""
    at = 0
    for end in _SENTENCE_END.finditer(text):
        yield at, end.end()
        at = end.end()
    if at < len(text):
        yield at, len(text)


def examples_of(text: str) -> Iterator[tuple[int, int]]:
    """The sentences of a text; long ones in several pieces, which end at blanks and so never within a secret."""
    for start, end in sentences_of(text):
        while end - start > EXAMPLE_CHARS and (blank := text.find(" ", start + EXAMPLE_CHARS, end)) >= 0:
            yield start, blank
            start = blank
        yield start, end


def _secret_values(text: str) -> list[tuple[int, int]]:
    """The pattern spans without the names to which secrets are assigned."""
    return [(PATTERNS["assign"].match(text, a).start(1) if kind == "assign" else a, b) for kind, a, b in known_secrets(text)]


def _tagged(text: str, start: int, end: int, secrets: list[tuple[int, int]]) -> tuple[list[str], list[int]]:
    """Tokens and true tags of one example; the patterns' spans are the truth."""
    tokens = list(_TOKEN.finditer(text, start, end))
    tags: list[int] = []
    for i, token in enumerate(tokens):
        owner = next((s for s in secrets if s[0] < token.end() and s[1] > token.start()), None)
        inside = owner and i and tags[-1] != OUTSIDE and owner[0] < tokens[i - 1].end()
        tags.append(OUTSIDE if owner is None else INSIDE if inside else BEGIN)
    return [t.group() for t in tokens], tags


def train(docs: DataFrame, max_sentences: int = 4000) -> SecretField:
    """Fit the field on at most ``max_sentences`` sentences: half with secrets, a quarter with digits but
    no secret, and a quarter without either, where there are as many. Half of them hide their wording.

    The sample is the sentences with the smallest checksums, so it does not depend on the order of rows.
    """
    shares = {"secret": max_sentences // 2, "digits": max_sentences // 4, "plain": max_sentences // 4}

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        smallest: dict[str, list] = {kind: [] for kind in shares}
        chosen: dict[str, set[int]] = {kind: set() for kind in shares}
        for text in (t for batch in batches for t in batch["text"] if t):
            secrets, whole = _secret_values(text), None
            for start, end in examples_of(text):
                sentence = text[start:end]
                if not sentence.strip():
                    continue
                kind = ("secret" if any(a < end and b > start for a, b in secrets)
                        else "digits" if _DIGIT.search(sentence) else "plain")
                rank, heap = zlib.crc32(sentence.encode("utf-8", "replace")), smallest[kind]
                if rank in chosen[kind] or len(heap) == shares[kind] and rank > -heap[0][0]:
                    continue
                tokens, tags = _tagged(text, start, end, secrets)
                if tags:
                    whole = whole or text_features(is_crowded(sum(map(is_opaque, _TOKEN.findall(text)))), len(text))
                    chosen[kind].add(rank)
                    heapq.heappush(heap, (-rank, tokens, whole, tags))
                    if len(heap) > shares[kind]:
                        chosen[kind].discard(-heapq.heappop(heap)[0])
        yield pd.DataFrame([(-rank, kind, sentence_features(tokens, whole, rank % 2 == 0), tags)
                            for kind, heap in smallest.items() for rank, tokens, whole, tags in heap],
                           columns=["rank", "kind", "features", "tags"])

    found = settle(docs.select("text").mapInPandas(
        examples, "rank long, kind string, features array<array<int>>, tags array<int>"), "secret-examples")
    rows = [row for kind, share in shares.items()
            for row in found.where(F.col("kind") == kind).groupBy("kind", "rank").agg(F.min(F.struct("features", "tags")).alias("example"))
            .orderBy("rank").limit(share).collect()]
    if not any(row["kind"] == "secret" for row in rows):
        return SecretField.empty()
    return SecretField.empty().fit([([list(f) for f in row["example"]["features"]], list(row["example"]["tags"])) for row in rows])


def find_all(texts: list[str], model: SecretField) -> list[list[Span]]:
    """All spans of each text: those of the patterns, and what the field adds where no pattern span lies."""
    results = []
    for text, tags in zip(texts, model.tag(texts)):
        spans = known_secrets(text)
        if tags.any():
            added: list[list[int]] = []
            for token, tag in zip(_TOKEN.finditer(text), tags):
                if tag == INSIDE and added:
                    added[-1][1] = token.end()
                elif tag == BEGIN:
                    added.append([token.start(), token.end()])
            known = list(spans)
            spans += [(LEARNED, a, b) for a, b in added if not any(s[1] < b and s[2] > a for s in known)]
        results.append(in_order(spans))
    return results


def find_secrets(text: str, model: SecretField) -> list[Span]:
    return find_all([text], model)[0]


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def scan_text(text: Column, model: SecretField) -> Column:
    """Secret spans of a text column, in code points with exclusive ends; none for a null text."""
    shared = SparkSession.active().sparkContext.broadcast((model.weights, model.moves))

    @F.pandas_udf(SPAN)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        loaded = SecretField(*shared.value)
        for texts in batches:
            found = [spans for group in _groups([t or "" for t in texts]) for spans in find_all(group, loaded)]
            yield pd.Series([[{"kind": k, "first": a, "last": b} for k, a, b in spans] for spans in found], dtype=object)

    return scan.asNondeterministic()(text)


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")


def run_scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document: counts per pattern, and all spans."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    scanned = docs.select("doc_id", scan_text(F.col("text"), train(docs)).alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != LEARNED)
    counts = [F.regexp_count(F.array_join("spans.kind", ","), F.lit(kind)).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return scanned.select("doc_id", *counts, F.sha2(_listing(known), 256).alias("base_sha256"),
                          _listing(F.col("spans")).alias("spans"))
