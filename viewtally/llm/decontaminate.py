"""Benchmark decontamination: Wu-Manber search for many word windows at once.

Test strings are the 13-word windows of the benchmark items.  A scan looks at
the last two words of the place where a window could end: the shift table says
how far the next possible end is, so most words are never looked at.  Where a
window may end, its last words select a bucket of test strings, and comparing
the words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.batches import SLICE_ROWS

WINDOW = 13

#: Benchmark text searched for in one pass.  Larger benchmarks take more passes, each with a table of this size.
BLOCK_BYTES = 8 << 20

#: Lower-cases A-Z and turns ASCII characters that are no letter or digit into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters; null has none."""
    return text.translate(_WORD_BYTES).split() if text else []


class WindowSearch:
    """Shift table and suffix buckets for test strings of one length in words."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block, self.suffix = length, min(2, length), min(4, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list[tuple[list[bytes], set[str]]]] = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.farthest), length - end)
            self.buckets[window[-self.suffix:]].append((list(window), items))

    def occurrences(self, words: list[bytes]):
        """(end, items) of each occurrence, in order."""
        end, n, block, farthest = self.length, len(words), self.block, self.farthest
        shift = self.shift.get
        while end <= n:
            step = shift(tuple(words[end - block:end]), farthest)
            if step:
                end += step
                continue
            for window, items in self.buckets.get(tuple(words[end - self.suffix:end]), ()):
                if words[end - self.length:end] == window:
                    yield end, items
            end += 1


def build_searches(items: list[tuple[str | None, bytes]]) -> list[WindowSearch]:
    """One search for each window length: 13 words, or the whole of a shorter item.  Items without an id add no name."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            windows[length][tuple(words[at:at + length])].update(() if item is None else (item,))
    return [WindowSearch(length, found) for length, found in sorted(windows.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps that cover the same positions."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN)),
                      T.StructField("items", T.ArrayType(T.StringType()))])


def find_benchmark_text(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns), ``n_words``, ``spans`` and ``items`` of each document.

    ``spans`` are the word ranges inside any occurrence of a window; ``items``
    the ids, as text, of the items with occurring windows.  Null and empty
    texts have no words and no hits.  Items without text are not searched
    for; those without an id are, and only missing from ``items``.  Each document is scanned once for each block of
    benchmark text; nothing is shuffled unless there are several blocks.
    """
    items = benchmark.where("text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    frame = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col("text").cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast(FOUND["spans"].dataType).alias("spans"),
        F.array().cast(FOUND["items"].dataType).alias("items"))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        table = spark.sparkContext.broadcast([(r[0], bytes(r[1])) for r in block])
        frame = frame.mapInArrow(_scanner(table, k == blocks - 1), frame.schema)
    return frame.drop("text")


def _scanner(table, last: bool):
    """Add one block's findings to each row; the last pass drops the text."""

    def scan(batches):
        searches = build_searches(table.value)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                texts, counts, spans, items = part.column("text"), [], [], []
                for text, old_spans, old_items in zip(
                        texts.to_pylist(), part.column("spans").to_pylist(), part.column("items").to_pylist()):
                    words = words_of(text)
                    hits, found = [(s["start"], s["end"]) for s in old_spans], set(old_items)
                    for search in searches:
                        for end, names in search.occurrences(words):
                            hits.append((end - search.length, end))
                            found |= names
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in merge_spans(hits)])
                    items.append(sorted(found))
                kind = batch.schema
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.nulls(len(texts), kind.field("text").type) if last else texts,
                     pa.array(counts, pa.int64()), pa.array(spans, kind.field("spans").type),
                     pa.array(items, kind.field("items").type)], names=kind.names)

    return scan


def contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit``, ``n_items`` and ``contaminated``: at least one word in twenty is benchmark text."""
    return found.withColumns({
        "n_hit": F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]),
        "n_items": F.size("items").cast("long")}).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
