"""Deal arrays out by a key: a few rows with packed columns instead of a row for each value.

Map tasks pack what belongs to the same bucket into one row for each column;
Spark shuffles and sorts the rows by bucket, and a task unpacks one bucket after
the other.  The number of buckets follows the size of the input, so what is
unpacked at once does not grow with it, while the number of partitions is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from viewtally.llm import windows

#: Bytes of text whose values meet at once.
BUCKET_BYTES = 8 << 20
#: Partitions of a shuffle by bucket.
MOST_PARTITIONS = 20_000
#: Texts looked at to find common anchors: this many bytes or this share, whichever is more.
SAMPLE_BYTES = 32 << 20
SAMPLE_SHARE = 0.001
#: An anchor is common if its pieces would take up this part of a bucket ...
COMMON_PART = 0.05
#: ... and at least one in this many of all pieces.  So there are never more common anchors than that.
MOST_COMMON = 2_000_000
#: Bytes of text that a task packs at a time.
SLICE_BYTES = 4 << 20


def plan_buckets(spark: SparkSession, documents: DataFrame, find: Callable[[list, list[bytes]], windows.Pieces],
                 folder: str) -> tuple[int, Broadcast]:
    """Number of buckets for values taken from all texts, and the common anchors in order.

    ``find`` gives the pieces of some ids and texts.  Like the bounds of a
    range partitioning, common anchors are estimated from a sample: they
    decide where windows meet, never which of them are equal.
    """
    texts = identified(documents)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // BUCKET_BYTES)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in text_slices(batches):
            found = find(ids, part)
            _, at = np.unique(found.content, return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.anchor[at].view(np.int64)), pa.array(found.content[at].view(np.int64))],
                                             names=["anchor", "content"])

    sample = texts.sample(min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / max(1, size))), seed=1)
    counts = store(sample.mapInArrow(surroundings, "anchor long, content long").distinct().groupBy("anchor").count(), f"{folder}/anchors")
    pieces = counts.agg(F.sum("count")).first()[0] or 0
    least = max(2, pieces * max(COMMON_PART / buckets, 1 / MOST_COMMON))
    common = counts.where(F.col("count") >= least).select("anchor").toArrow().column(0).to_numpy()
    return buckets, spark.sparkContext.broadcast(np.sort(common.view(np.uint64)))


def deal(buckets: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that has values; the values of a bucket keep their order."""
    order = np.argsort(buckets, kind="stable")
    ordered = buckets[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(ordered)]
    packed = {}
    for name, values in columns.items():
        values = values[order]
        packed[name] = pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(ordered[starts], pa.int64()), *packed.values()], names=["bucket", *packed])


def exchange(parcels: DataFrame, buckets: int, kinds: dict[str, type],
             work: Callable[[dict[str, np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """Bring the rows of each bucket together and run ``work`` once over all values of a bucket."""

    def unpack(parts: dict[str, list[bytes]]) -> dict[str, np.ndarray]:
        return {name: np.frombuffer(b"".join(parts.pop(name)), kind) for name, kind in kinds.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[bytes]] = {name: [] for name in kinds}
        current = None
        for batch in batches:
            bucket = batch.column("bucket").to_numpy()
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)])
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
                if current is not None and bucket[start] != current:
                    yield work(unpack(parts))
                    parts = {name: [] for name in kinds}
                current = bucket[start]
                for name, found in parts.items():
                    found.extend(batch.column(name).slice(start, end - start).to_pylist())
        if current is not None:
            yield work(unpack(parts))

    partitions = min(buckets, MOST_PARTITIONS)
    dealt = parcels.repartitionById(partitions, (F.col("bucket") % partitions).cast("int"))
    return dealt.sortWithinPartitions("bucket").mapInArrow(run, schema)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write the result of a step and read it back.  Its shuffle files go at once, as nothing needs them again."""
    spark, cleanup = frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.parquet(path)


def packed_schema(kinds: dict[str, type]) -> str:
    """Schema of the rows that ``deal`` makes."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in kinds)])


def arrow_schema(schema: str) -> pa.Schema:
    """Arrow form of a schema in SQL's notation; for use outside tasks."""
    return to_arrow_schema(T._parse_datatype_string(schema))


def text_slices(batches: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[tuple[list, list[bytes]]]:
    """(ids, texts) of the first two columns, about ``most`` (SLICE_BYTES) bytes at a time; null texts are empty."""
    most = most or SLICE_BYTES
    ids, texts, size = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            ids.append(name)
            texts.append(text)
            size += len(text)
            if size >= most:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def identified(documents: DataFrame) -> DataFrame:
    """Ids and texts, as bytes, of the documents that have both."""
    return documents.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
