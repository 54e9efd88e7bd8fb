"""Benchmark decontamination by multi-pattern search.

The patterns are runs of consecutive words of benchmark items. The search follows Wu and Manber on
words instead of characters: a table of word blocks says how far the search may jump when a block
ends at the current word (a whole pattern length if no pattern holds the block), the patterns that
end in a block stand in that block's bucket, and only they are compared with the text. Documents are
read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import byte_map, documents, settle
from saaslens.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_WORDS = 2
# Benchmark text that one search holds in memory; more text is searched in several passes.
SLICE_BYTES = 4_000_000

# Words are runs of digits, a-z (after lower-casing A-Z) and everything beyond ASCII.
_WORDS = byte_map(True, lambda b: b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A)

FOUND = "n_words long, spans array<struct<first: long, last: long>>, items array<string>"


def split_words(text: str | None) -> list[bytes]:
    return text.encode().translate(_WORDS).split() if text else []


def word_blocks(text: str | None, block_bytes: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text in blocks of bounded size, cut between words."""
    data, start = (text or "").encode().translate(_WORDS), 0
    while start < len(data):
        end = data.find(b" ", start + block_bytes)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class PassageSearch:
    """Finds every occurrence of the benchmark's word windows in a list of words."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        patterns: dict[int, dict[tuple, set]] = {}
        for item_id, text in items:
            words = split_words(text)
            size = min(window, len(words))
            for end in range(size, len(words) + 1) if size else ():
                patterns.setdefault(size, {}).setdefault(tuple(words[end - size:end]), set()).add(item_id)
        self.tables = [self._table(size, windows) for size, windows in patterns.items()]

    @staticmethod
    def _table(size: int, windows: dict[tuple, set]) -> tuple:
        """Shifts and buckets for the patterns of one length."""
        block = min(BLOCK_WORDS, size)
        shift: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, set]] = {}
        for words, items in windows.items():
            for end in range(block, size + 1):
                key = words[end - block:end]
                shift[key] = min(shift.get(key, size), size - end)
            buckets.setdefault(words[-block:], {})[words] = items
        return size, block, shift, buckets

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (first, last) word ranges inside any occurrence, and the items that occur."""
        spans, items = [], set()
        for size, block, shift, buckets in self.tables:
            jump, end = size - block + 1, size
            while end <= len(words):
                key = tuple(words[end - block:end])
                step = shift.get(key, jump)
                if not step:
                    owners = buckets[key].get(tuple(words[end - size:end]))
                    if owners:
                        spans.append((end - size, end - 1))
                        items |= owners
                end += step or 1
        return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], last)
        else:
            merged.append([first, last])
    return [tuple(span) for span in merged]


def _search_column(items: list[tuple[str, str]], window: int) -> Callable[[Column, Column], Column]:
    """A column function that adds what ``items`` hit to what earlier passes found."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        matcher = PassageSearch(items, window)
        for texts, old_spans, old_items in batches:
            rows = []
            for text, spans, names in zip(texts, old_spans, old_items):
                words = split_words(text)
                new_spans, new_items = matcher.find(words)
                if spans is not None and len(spans):
                    new_spans = merge_spans(new_spans + [(s["first"], s["last"]) for s in spans])
                    new_items = new_items.union(names)
                rows.append((len(words), [{"first": a, "last": b} for a, b in new_spans], sorted(new_items)))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search.asNondeterministic()


def mark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  into: str = "passages", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add a column that says where benchmark passages occur in each document's text.

    ``into`` becomes a struct: ``n_words``, ``spans`` (word ranges inside any occurrence, merged),
    ``items`` (ids, as sorted strings, of the items that have an occurring window). A window is
    ``window`` consecutive words of an item; an item with fewer words is one window.

    The item texts go to every task. Their total size is checked first: beyond ``slice_bytes`` the
    benchmark is split by hash, and the documents are searched and written once per slice.

    A null or empty text has no words and no hits; items without words never occur; items without
    an id are searched under the name "null"; repeated items and documents each count. An existing
    column named like ``into`` is replaced.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"),
                             F.col("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(size / slice_bytes))
    spans, names = F.lit(None).cast("array<struct<first: long, last: long>>"), F.lit(None).cast("array<string>")
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        search = _search_column([tuple(row) for row in part.collect()], window)
        docs = docs.withColumn(into, search(F.col("text"), spans, names))
        if slices > 1:
            docs = settle(docs, "benchmark-search")
            spans, names = F.col(into)["spans"], F.col(into)["items"]
    return docs


def hit_words(passages: Column) -> Column:
    """How many words of a document lie inside an occurrence."""
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def is_contaminated(passages: Column, percent: int = 5) -> Column:
    """True if at least ``percent`` of a document's words, and at least one, are benchmark words."""
    hit = hit_words(passages)
    return (hit > 0) & (hit * 100 >= passages["n_words"] * percent)


def run_mark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    marked = mark_passages(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    found = F.col("passages")
    return marked.select(
        "doc_id", found["n_words"].alias("n_words"), hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"))
