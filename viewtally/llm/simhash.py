"""Near-duplicates by SimHash: a byte-position inverted index with count filtering.

A fingerprint is 8 bytes.  Two fingerprints that differ in at most ``max_bits``
bits differ in at most as many bytes, so at least ``8 - max_bits`` bytes are
equal at their positions.  The index lists fingerprints by the values at some
positions; pairs that meet there are kept if they share the guaranteed number
of positional bytes, and then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.config import fresh_work_dir
from viewtally.llm.batches import add_results

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Entries of one posting list that one group compares.  Longer lists are
#: dealt out as pairs of blocks of this size.
BLOCK_ROWS = 4096


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the shingle hashes.

    Shingles are runs of lower-case words, repeats included; a text with fewer
    words is one shingle, and a text without words has fingerprint 0.
    """
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    count = len(words) - shingle_words + 1
    if count <= 1:
        return digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:count - 1].tolist()]
    hashes = np.fromiter([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())],
                         np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > count
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int, keep: list[str]) -> DataFrame:
    """``row`` (the kept columns) and ``fingerprint``, the 64 bits as a signed number."""

    def work(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(text, shingle_words) for text in texts.to_pylist()], np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_results(documents, keep, F.col("text").cast("binary"),
                       T.StructType([T.StructField("fingerprint", T.LongType())]), work)


def index_positions(max_bits: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions, one of which any similar pair agrees on in full.

    The positions are dealt into as many parts as leave ``width`` of the
    guaranteed equal ones in some part, and every choice within a part is a set.
    """
    equal = 8 - max_bits
    parts = max(1, (equal - 1) // (width - 1)) if width > 1 else 8
    groups = [range(8)[k::parts] for k in range(parts)]
    return [chosen for group in groups for chosen in combinations(group, min(width, len(group)))]


def index_width(rows: int, max_bits: int) -> int:
    """Byte positions in one index key: enough that lists of unrelated fingerprints stay short."""
    width = 1
    while width < 8 - max_bits and rows >> (8 * width) > 8:
        width += 1
    return width


def similar_pairs(spark: SparkSession, found: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    Each posting list gives a spanning forest of its similar pairs, so a large
    group of near copies adds links in proportion to its size, and no two
    similar fingerprints end up unconnected.
    """
    rows = found.count()
    width = index_width(rows, max_bits)
    sets = index_positions(max_bits, width)
    key = lambda chosen: F.concat(F.lit(bytes([len(chosen), sum(1 << p for p in chosen)])), *(
        F.substring(F.col("_bytes"), p + 1, 1) for p in chosen))
    entries = (found.select("fingerprint", F.unhex(F.lpad(F.hex("fingerprint"), 16, "0")).alias("_bytes"))
               .select("fingerprint", F.explode(F.array(*(key(chosen) for chosen in sets))).alias("key")))
    lists = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    # A long list becomes pairs of blocks: an entry of block k goes to every pair that k is part of.
    members = entries.join(lists, "key").withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
    members = members.select("key", "fingerprint", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    members = members.select(
        "fingerprint", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("list"))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + rows * len(sets) // 2_000_000)
    return (members.repartition(partitions, "list").sortWithinPartitions("list")
            .mapInArrow(_linker(max_bits), "a long, b long").distinct())


def _linker(max_bits: int):
    """Compare the fingerprints of each list; lists arrive one after the other."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept_prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([kept_keys, batch.column("list").to_numpy()])
            prints = np.concatenate([kept_prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last list may go on
            yield _links(keys[:last], prints[:last], max_bits)
            kept_keys, kept_prints = keys[last:], prints[last:]
        yield _links(kept_keys, kept_prints, max_bits)

    return link


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """A spanning forest of the similar pairs within each run of equal keys."""
    order = np.lexsort((prints, keys))
    keys, prints = keys[order], prints[order]
    least_equal = 8 - max_bits
    first, second = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, int(sizes[sizes <= 64].max(initial=1))):
        at = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step]))
        a, b = prints[at], prints[at + step]
        near = _similar(a, b, least_equal, max_bits)
        first.append(a[near])
        second.append(b[near])
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        a, b = _forest(np.unique(prints[start:start + size]), least_equal, max_bits)
        first.append(a)
        second.append(b)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(x).view(np.int64)) for x in (first, second)], names=["a", "b"])


def _similar(a: np.ndarray, b: np.ndarray, least_equal: int, max_bits: int) -> np.ndarray:
    """Count filter, then the bits themselves for the pairs that pass it."""
    differing = np.atleast_1d(a ^ b)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    passed = shared >= least_equal
    passed[passed] = np.bitwise_count(differing[passed]) <= max_bits
    return passed


def _forest(prints: np.ndarray, least_equal: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of connected fingerprints: every one is visited from a known one once."""
    rest, first, second = prints, [], []
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            one = frontier.pop()
            near = _similar(rest ^ one, np.uint64(0), least_equal, max_bits)
            found = rest[near]
            first.append(np.full(len(found), one))
            second.append(found)
            frontier.extend(found)
            rest = rest[~near]
    return (np.concatenate([np.empty(0, np.uint64), *first]), np.concatenate([np.empty(0, np.uint64), *second]))


def components(spark: SparkSession, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest ``label`` reachable over the links.

    ``nodes`` has ``node`` and ``label``.  Each round every node takes the
    smallest label among its neighbours, and neighbours are then replaced by
    what their own neighbourhood points to, so that long chains halve.  Every
    round is written to the shared folder, which also cuts the lineage.
    """
    folder = fresh_work_dir(spark, "components")
    # Labels travel with the links and their node so that ties cannot arise; null labels sort last.
    named = nodes.select("node", F.struct(F.col("label").isNull().alias("nameless"), "label", "node").alias("own"))
    edges = (links.join(named.select(F.col("node").alias("a"), F.col("own").alias("u")), "a")
             .join(named.select(F.col("node").alias("b"), F.col("own").alias("v")), "b").select("u", "v").where("u != v"))
    edges.write.parquet(f"{folder}/0")
    edges, step = spark.read.parquet(f"{folder}/0"), 0
    while True:
        # Large star: each node's larger neighbours point to its smallest one.
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        # Small star: each node and its smaller neighbours point to the smallest of them.
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        smallest = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v")))).distinct()
        step += 1
        small.write.parquet(f"{folder}/{step}")
        before, edges = edges, spark.read.parquet(f"{folder}/{step}")
        if _same(before, edges):
            break
    roots = edges.groupBy(F.col("u.node").alias("node")).agg(F.min("v.label").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "label").alias("component"))


def _same(before: DataFrame, after: DataFrame) -> bool:
    """Whether two link tables hold the same rows, by count and an order-free checksum."""
    digest = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return digest(before) == digest(after)


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Equal fingerprints always belong together, so only distinct ones enter the
    index.  ``component_id`` is the smallest doc_id reachable over links.
    Null, empty and blank texts have fingerprint 0 and form one group with
    whatever is near it.
    """
    folder = fresh_work_dir(spark, "fingerprints")
    fingerprints(documents, shingle_words, ["doc_id"]).select("row.doc_id", "fingerprint").write.parquet(folder)
    rows = spark.read.parquet(folder)
    nodes = rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("label"))
    links = similar_pairs(spark, nodes.select(F.col("node").alias("fingerprint")), max_bits)
    groups = components(spark, nodes, links)
    return (rows.join(groups, F.col("fingerprint") == F.col("node"))
            .select("doc_id", "fingerprint", F.col("component").alias("component_id")))
