"""Removal of long repeated passages through a compacted De Bruijn graph of words.

Every run of 13 words is an edge of the graph, from its first 12 words to its
last 12.  Edges are dealt out by their least word run, or one by one where that run
is common, so neighbouring edges mostly meet in the same task, and stretches that the corpus repeats without
branching compact there into one path with its earliest source.  Paths that
continue each other are then joined across tasks into long spans.  Each span is
verified against the words at its source before it is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir
from viewtally.llm import parcels, windows
from viewtally.llm.decontaminate import merge_spans

EDGE_WORDS = 13
ANCHOR_WORDS = 5

_KINDS = {"doc": np.int64, "first": np.int32, "count": np.uint8, "edge": np.uint64, "path": np.int64}
_PATH = ["doc_id", "first", "edges", "source", "source_first"]
PATH_SCHEMA = "doc_id long, first long, edges long, source long, source_first long"


def _edges(ids: list[int], texts: list[bytes], common: np.ndarray = np.empty(0, np.uint64)) -> tuple[np.ndarray, np.ndarray, windows.Pieces, np.ndarray]:
    """Ids in order, the number of words of their texts, and these texts' pieces and edges."""
    order = np.argsort(ids, kind="stable")
    words = [texts[k].split() for k in order]
    sizes = np.array([len(w) for w in words], np.int64)
    units = np.fromiter((xxhash.xxh64_intdigest(w) for text in words for w in text), np.uint64, int(sizes.sum()))
    return np.array(ids, np.int64)[order], sizes, *windows.pieces(units, sizes, EDGE_WORDS, ANCHOR_WORDS, common)


def edge_parcels(documents: DataFrame, buckets: int, common: Broadcast) -> DataFrame:
    """The edges of all documents, packed by the bucket of their anchor.

    Of equal pieces within a batch only the one in the smallest document is
    compared with the rest of the corpus; the others already have a source.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ids, texts in parcels.text_slices(batches):
            ids, sizes, found, edges = _edges(slice_ids, texts, common.value)
            doc, first = ids[found.text], found.first - (np.cumsum(sizes) - sizes)[found.text]
            _, earliest, same = np.unique(found.content, return_index=True, return_inverse=True)
            earliest = earliest[same]
            known = doc[earliest] < doc
            paths = np.stack([doc, first, found.count, doc[earliest], first[earliest]], axis=1)[known]
            open_ = ~known
            count = found.count[open_]
            bucket = (found.anchor[open_] % np.uint64(buckets)).astype(np.int64)
            # Edges in the order of their pieces' buckets, as deal() will put the pieces.
            order = np.argsort(bucket, kind="stable")
            bucket, count = bucket[order], count[order]
            places = np.repeat(found.first[open_][order] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            rows = parcels.deal(bucket, {"doc": doc[open_][order], "first": first[open_][order].astype(np.int32), "count": count.astype(np.uint8)})
            per_edge = parcels.deal(np.repeat(bucket, count), {"edge": edges[places]})
            nothing = pa.array([b""] * rows.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, per_edge.column("edge"), nothing], names=["bucket", *_KINDS])
            if len(paths):
                empty = pa.array([b""], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[0]) % buckets], pa.int64()), empty, empty, empty, empty, pa.array([paths.tobytes()], pa.binary())],
                    names=["bucket", *_KINDS])

    return parcels.identified(documents).mapInArrow(pack, parcels.packed_schema(_KINDS))


def _paths(parts: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Paths of edges that also start in a smaller document, with their earliest source."""
    ends = np.cumsum(parts["count"], dtype=np.int64)
    order = np.lexsort((parts["first"], parts["doc"]))
    count = parts["count"][order].astype(np.int64)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    edge = parts["edge"][np.repeat((ends - parts["count"])[order], count) + inside]
    doc = np.repeat(parts["doc"][order], count)
    place = np.repeat(parts["first"][order].astype(np.int64), count) + inside
    ranked = np.argsort(edge, kind="stable")  # equal edges by document and place
    new = np.r_[True, edge[ranked][1:] != edge[ranked][:-1]][:len(edge)]
    earliest = np.empty(len(edge), np.int64)
    earliest[ranked] = ranked[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.flatnonzero(doc[earliest] < doc)
    doc, place, source, source_place = doc[repeated], place[repeated], doc[earliest[repeated]], place[earliest[repeated]]
    goes_on = ((doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + 1) & (source[1:] == source[:-1])
               & (source_place[1:] == source_place[:-1] + 1))
    starts = np.flatnonzero(np.r_[True, ~goes_on][:len(doc)])
    found = np.stack([doc[starts], place[starts], np.diff(np.r_[starts, len(doc)]), source[starts], source_place[starts]], axis=1)
    found = np.concatenate([found, parts["path"].reshape(-1, 5)])
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], names=_PATH)


def compact(paths: DataFrame) -> DataFrame:
    """Join paths of a document that continue each other, in the document as at the source."""
    line = Window.partitionBy("doc_id", "source", F.col("first") - F.col("source_first")).orderBy("first")
    marked = paths.withColumn("_starts", F.coalesce(
        (F.col("first") > F.lag(F.col("first") + F.col("edges")).over(line)).cast("int"), F.lit(1)))
    marked = marked.withColumn("_span", F.sum("_starts").over(line))
    return marked.groupBy("doc_id", "source", (F.col("first") - F.col("source_first")).alias("_shift"), "_span").agg(
        F.min("first").alias("first"), (F.max(F.col("first") + F.col("edges")) - F.min("first")).alias("edges"),
        F.min("source_first").alias("source_first")).select(*_PATH)


_DIGESTS = "array<struct<source:long,source_first:long,edges:long,digest:binary>>"
CUT_SCHEMA = f"doc_id long, text string, n_words long, n_removed long, cut boolean, claimed {_DIGESTS}, held {_DIGESTS}"


def _cutter(schema: pa.Schema):
    """Remove each document's spans, and give the digests of its spans and of those it is the source of."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for row in batch.slice(at, 500).to_pylist():
                    words = (row["text"] or b"").split()
                    digest = lambda first, edges: xxhash.xxh3_128_digest(b" ".join(words[first:first + edges + EDGE_WORDS - 1]))
                    spans = merge_spans([(s["first"], s["first"] + s["edges"] + EDGE_WORDS - 1) for s in row["spans"] or ()])
                    kept, end = [], 0
                    for start, stop in spans:
                        kept += words[end:start]
                        end = stop
                    kept += words[end:]
                    rows.append({
                        "doc_id": row["doc_id"], "text": b" ".join(kept).decode(errors="replace"), "n_words": len(words), "n_removed": len(words) - len(kept),
                        "cut": bool(spans),
                        "claimed": [{"source": s["source"], "source_first": s["source_first"], "edges": s["edges"],
                                     "digest": digest(s["first"], s["edges"])} for s in row["spans"] or ()],
                        "held": [{"source": row["doc_id"], "source_first": s["source_first"], "edges": s["edges"],
                                  "digest": digest(s["source_first"], s["edges"])} for s in row["asked"] or ()]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return cut


def remove_repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (the kept words joined by spaces), ``n_words`` and ``n_removed``.

    A word goes if a run of 13 words that covers it also starts in a document
    with a smaller id, judged on the texts as they came in.  Null, empty and
    short texts lose nothing.  Rows with equal ids are one document to each
    other; documents without an id are neither compared nor cut.
    """
    folder = fresh_work_dir(spark, "repeated-passages")
    buckets, common = parcels.plan_buckets(spark, documents, lambda ids, texts: _edges(ids, texts)[2], folder)
    paths = parcels.store(parcels.exchange(edge_parcels(documents, buckets, common), buckets, _KINDS, _paths, PATH_SCHEMA), f"{folder}/paths")
    spans, attempt = parcels.store(compact(paths), f"{folder}/spans"), 0
    while True:
        own = spans.groupBy(F.col("doc_id").alias("_own")).agg(
            F.collect_list(F.struct("first", "edges", "source", "source_first")).alias("spans"))
        asked = (spans.select("source", "source_first", "edges").distinct().groupBy(F.col("source").alias("_asked"))
                 .agg(F.collect_list(F.struct("source_first", "edges")).alias("asked")))
        marks = own.join(asked, F.col("_own") == F.col("_asked"), "full").select(
            F.coalesce("_own", "_asked").alias("_doc"), "spans", "asked")
        texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        marked = texts.join(marks, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "spans", "asked")
        cut = parcels.store(marked.mapInArrow(_cutter(parcels.arrow_schema(CUT_SCHEMA)), CUT_SCHEMA), f"{folder}/cut-{attempt}")
        claimed = cut.select("doc_id", F.explode("claimed").alias("c")).select("doc_id", "c.*")
        held = cut.select(F.explode("held").alias("h")).select("h.*").withColumnRenamed("digest", "found")
        wrong = claimed.join(held, ["source", "source_first", "edges"]).where("digest != found")
        if wrong.isEmpty():
            return cut.select("doc_id", "text", "n_words", "n_removed")
        # Two different runs of words had one hash: their span is no repeat.
        attempt += 1
        spans = parcels.store(spans.join(wrong, ["doc_id", "source", "source_first", "edges"], "left_anti"), f"{folder}/spans-{attempt}")
