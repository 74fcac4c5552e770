"""Removal of repeated byte strings with a family of suffix arrays.

Only suffixes that begin at an anchor are indexed; any two equal strings of 50
bytes have the same anchor at the same place.  Each task keeps the suffixes of
its share of the anchors.  Batches of documents come in order of their ids: a
new batch gets a sorted suffix array, is merge-scanned against the levels
before it, and becomes a level itself; levels of equal size merge, so there are
only about as many as the logarithm of the number of batches.

Mostly a suffix and what surrounds it are known as a whole, or new.  Where the
surroundings agree only in part, their strings of 50 bytes are compared one by
one in a second round.  Strings around an anchor with very many surroundings are
indexed one by one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir
from viewtally.llm import parcels, windows
from viewtally.llm.batches import slices
from viewtally.llm.decontaminate import merge_spans

MATCH_BYTES = 50
ANCHOR_BYTES = 18
#: Batches that the documents of one task are indexed in.
BATCHES = 16
#: Bytes that are hashed at a time; their arrays take about a hundred times as much memory.
HASHED_BYTES = 1 << 18

#: A scattered odd value for each byte.
_UNITS = windows.mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)

_SUFFIX = {"doc": np.int64, "first": np.int32, "count": np.uint8, "anchor": np.uint32, "content": np.uint64, "run": np.int64}
_STRING = {"doc": np.int64, "first": np.int32, "string": np.uint64, "run": np.int64}
MARK_SCHEMA = "doc_id long, first long, strings long, partly boolean"
_MARK = ["doc_id", "first", "strings", "partly"]


def _hashed(ids: list[int], texts: list[bytes], common: np.ndarray = np.empty(0, np.uint64)) -> tuple[np.ndarray, windows.Pieces]:
    """Ids in order, and the pieces of their texts with places within each text.

    Texts are hashed some bytes at a time, long ones in overlapping segments:
    a piece that ends with its segment is merely compared in part later.
    """
    order = np.argsort(ids, kind="stable")
    sizes = np.array([len(texts[k]) for k in order], np.int64)
    segments = np.maximum(1, -((MATCH_BYTES - 1 - sizes) // HASHED_BYTES))
    text = np.repeat(np.arange(len(sizes)), segments)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)) * HASHED_BYTES
    length = np.minimum(sizes[text] - offset, HASHED_BYTES + MATCH_BYTES - 1)
    start = np.cumsum(length) - length
    groups = np.flatnonzero(np.diff(start // HASHED_BYTES, prepend=-1))
    found = []
    for low, high in zip(groups, np.r_[groups[1:], len(text)]):
        joined = b"".join([texts[order[t]][o:o + n] for t, o, n in zip(text[low:high], offset[low:high], length[low:high])])
        part, _ = windows.pieces(_UNITS[np.frombuffer(joined, np.uint8)], length[low:high], MATCH_BYTES, ANCHOR_BYTES, common)
        at = low + part.text.astype(np.int64)
        found.append(part._replace(text=text[at], first=part.first + start[low] - start[at] + offset[at]))
    return np.array(ids, np.int64)[order], windows.Pieces(*map(np.concatenate, zip(*found)))


def _joined(doc: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Rows of document, first string and number of strings; runs that continue each other become one."""
    order = np.lexsort((first, doc))
    doc, first, count = doc[order], first[order], count[order]
    starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (first[1:] != first[:-1] + count[:-1])])
    return np.stack([doc[starts], first[starts], np.add.reduceat(count, starts)], axis=1)


def suffix_parcels(documents: DataFrame, buckets: int, common: Broadcast) -> DataFrame:
    """The anchored suffixes of all documents, packed by bucket.

    Suffixes that a smaller document of the same slice has with equal
    surroundings are known repeats and pass through as such.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ids, texts in parcels.text_slices(batches):
            ids, found = _hashed(slice_ids, texts, common.value)
            doc, first = ids[found.text], found.first
            _, earliest, same = np.unique(found.content, return_index=True, return_inverse=True)
            known = doc[earliest[same]] < doc
            new = ~known
            rows = parcels.deal((found.anchor[new] % np.uint64(buckets)).astype(np.int64), {
                "doc": doc[new], "first": first[new].astype(np.int32), "count": found.count[new].astype(np.uint8),
                "anchor": (found.anchor[new] >> np.uint64(32)).astype(np.uint32), "content": found.content[new]})
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([b""] * rows.num_rows, pa.binary())], names=["bucket", *_SUFFIX])
            if known.any():
                empty = pa.array([b""], pa.binary())
                runs = _joined(doc[known], first[known], found.count[known])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0]) % buckets], pa.int64()), *[empty] * 5, pa.array([runs.tobytes()], pa.binary())],
                    names=["bucket", *_SUFFIX])

    return parcels.identified(documents).mapInArrow(pack, parcels.packed_schema(_SUFFIX))


class Levels:
    """Suffix arrays of doubling size.

    An array holds numbers of the task's suffixes in the order of their
    content, which is also an order of whole surroundings; their anchors are
    kept sorted beside it.
    """

    def __init__(self, anchor: np.ndarray, content: np.ndarray, doc: np.ndarray):
        self.anchor, self.content, self.doc = anchor, content, doc
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(len(doc), bool)
        self.partly = np.zeros(len(doc), bool)

    def add(self, batch: np.ndarray) -> None:
        """Index a batch of suffixes in order of documents; none is from before the last batch."""
        array = batch[np.argsort(self.content[batch], kind="stable")]
        first = np.searchsorted(self.content[array], self.content[array])
        array = self.settle(array, self.doc[array[first]])
        for _, level, _ in self.levels:
            found, at = windows.among(self.content[array], self.content[level])
            array = self.settle(array, np.where(found, self.doc[level[at]], self.doc[array]))
        if not len(array):
            return
        # Within the batch an anchor with several contents is one to compare in part.
        by_anchor = array[np.lexsort((self.content[array], self.anchor[array]))]
        anchors, contents = self.anchor[by_anchor], self.content[by_anchor]
        low, high = np.searchsorted(anchors, anchors), np.searchsorted(anchors, anchors, "right")
        self.partly[by_anchor[contents[low] != contents[high - 1]]] = True
        for _, level, known in self.levels:
            self.partly[array[windows.among(self.anchor[array], known)[0]]] = True
            self.partly[level[windows.among(self.anchor[level], anchors)[0]]] = True
        size = 1
        while self.levels and self.levels[-1][0] == size:
            _, level, known = self.levels.pop()
            array = np.concatenate([level, array])
            array = array[np.argsort(self.content[array], kind="stable")]
            anchors = np.sort(np.concatenate([known, anchors]), kind="stable")
            size *= 2
        self.levels.append((size, array, anchors))

    def settle(self, array: np.ndarray, earliest: np.ndarray) -> np.ndarray:
        """Mark suffixes whose content an earlier document has; the others are left."""
        repeated = earliest < self.doc[array]
        self.repeated[array[repeated]] = True
        return array[~repeated]


def _scan_suffixes(parts: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Marks of the suffixes of one task: repeated with all their strings, or to be compared in part."""
    index = Levels(parts["anchor"], parts["content"], parts["doc"])
    for batch in np.array_split(np.argsort(parts["doc"], kind="stable"), BATCHES):
        if len(batch):
            index.add(batch)
    marked = np.flatnonzero(index.repeated | index.partly)
    runs = parts["run"].reshape(-1, 3)
    return pa.RecordBatch.from_arrays([
        pa.array(np.r_[parts["doc"][marked], runs[:, 0]]), pa.array(np.r_[parts["first"][marked], runs[:, 1]].astype(np.int64)),
        pa.array(np.r_[parts["count"][marked], runs[:, 2]].astype(np.int64)),
        pa.array(np.r_[~index.repeated[marked], np.zeros(len(runs), bool)])], names=_MARK)


def _strings_at(text: bytes, places: np.ndarray) -> np.ndarray:
    """Hashes of the strings of a text that begin at some places, taken some bytes at a time."""
    found = np.empty(len(places), np.uint64)
    for start in range(0, len(text), HASHED_BYTES):
        here = np.flatnonzero(places // HASHED_BYTES == start // HASHED_BYTES)
        if len(here):
            part = np.frombuffer(text, np.uint8)[start:start + HASHED_BYTES + MATCH_BYTES - 1]
            found[here] = windows.Hashes(_UNITS[part]).runs(MATCH_BYTES)[places[here] - start]
    return found


def string_parcels(marked: DataFrame, buckets: int) -> DataFrame:
    """The single strings of suffixes that are known in part, packed by bucket.

    Of equal strings within a slice only those of the smallest document are
    compared with the rest; the others are known repeats.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rows in slices(batch.column("text")):
                part = batch.slice(at, rows)
                ids, places, strings = [], [], []
                for doc, text, spans in sorted(zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))), key=lambda row: row[0]):
                    first = np.array([s["first"] for s in spans], np.int64)
                    count = np.array([s["strings"] for s in spans], np.int64)
                    places.append(np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum()))
                    strings.append(_strings_at(text, places[-1]))
                    ids.append(np.full(len(places[-1]), doc, np.int64))
                doc, first, string = map(np.concatenate, (ids, places, strings))
                _, earliest, same = np.unique(string, return_index=True, return_inverse=True)
                known = doc[earliest[same]] < doc
                new = ~known
                dealt = parcels.deal((string[new] % np.uint64(buckets)).astype(np.int64), {
                    "doc": doc[new], "first": first[new].astype(np.int32), "string": string[new]})
                yield pa.RecordBatch.from_arrays([*dealt.columns, pa.array([b""] * dealt.num_rows, pa.binary())], names=["bucket", *_STRING])
                if known.any():
                    empty = pa.array([b""], pa.binary())
                    runs = _joined(doc[known], first[known], np.ones(known.sum(), np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(doc[0]) % buckets], pa.int64()), *[empty] * 3, pa.array([runs.tobytes()], pa.binary())],
                        names=["bucket", *_STRING])

    return marked.mapInArrow(pack, parcels.packed_schema(_STRING))


def _scan_strings(parts: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Marks of the strings that a smaller document has too."""
    order = np.lexsort((parts["doc"], parts["string"]))
    doc, string = parts["doc"][order], parts["string"][order]
    new = np.r_[True, string[1:] != string[:-1]][:len(string)]
    repeated = order[doc[np.flatnonzero(new)][np.cumsum(new) - 1] < doc]
    runs = parts["run"].reshape(-1, 3)
    return pa.RecordBatch.from_arrays([
        pa.array(np.r_[parts["doc"][repeated], runs[:, 0]]), pa.array(np.r_[parts["first"][repeated].astype(np.int64), runs[:, 1]]),
        pa.array(np.r_[np.ones(len(repeated), np.int64), runs[:, 2]]), pa.array(np.zeros(len(repeated) + len(runs), bool))], names=_MARK)


CUT_SCHEMA = "doc_id long, text binary, n_bytes long, spans array<struct<start:int,end:int>>"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts, sizes, cuts = [], [], []
            for text, marks in zip(part.column("text").to_pylist(), part.column("marks").to_pylist()):
                text = text or b""
                spans = merge_spans([(m["first"], m["first"] + m["strings"] + MATCH_BYTES - 1) for m in marks or ()])
                kept, end = [], 0
                for start, stop in spans:
                    kept.append(text[end:start])
                    end = stop
                texts.append(b"".join([*kept, text[end:]]))
                sizes.append(len(text))
                cuts.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64()), pa.array(cuts, span)],
                names=["doc_id", "text", "n_bytes", "spans"])


def remove_repeated_strings(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (the kept bytes), ``n_bytes`` and ``spans``, the removed byte ranges.

    A byte goes if a string of 50 bytes that covers it also starts in a
    document with a smaller id, judged on the texts as they came in.  Null,
    empty and short texts lose nothing.  Rows with equal ids are one document
    to each other; documents without an id are neither compared nor cut.
    """
    folder = fresh_work_dir(spark, "repeated-strings")
    buckets, common = parcels.plan_buckets(spark, documents, lambda ids, texts: _hashed(ids, texts)[1], folder)
    marks = parcels.store(parcels.exchange(
        suffix_parcels(documents, buckets, common), buckets, _SUFFIX, _scan_suffixes, MARK_SCHEMA), f"{folder}/suffixes")
    partly = marks.where("partly").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("first", "strings")).alias("spans"))
    texts = parcels.identified(documents)
    strings = string_parcels(texts.join(partly, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "spans"), buckets)
    single = parcels.store(parcels.exchange(strings, buckets, _STRING, _scan_strings, MARK_SCHEMA), f"{folder}/strings")
    repeated = marks.where("not partly").union(single)
    repeated = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("first", "strings")).alias("marks"))
    whole = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (whole.join(repeated, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "marks")
            .mapInArrow(_cut, CUT_SCHEMA))
