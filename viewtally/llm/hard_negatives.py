"""Hard negatives: for every anchor and positive, the closest rows of other labels within a band below the positive.

An anchor's positives are the rows of its label that score highest with it.  The
negatives of a positive score between a share of its score and the score itself,
so the bands of an anchor's positives overlap.  The positives' scores cut the
scale into slots that don't.  Every task keeps the best rows of each slot, and
so does the merge of all tasks.  The best of a positive's band are those of its
slot and all lower ones: going down from the lowest slot up, each slot is put
before what the lower ones gave.

Anchors are a stated set of queries; they meet all rows in blocks of bounded
size, one block of anchors after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir
from viewtally.llm.vectors import matrix, write_vectors

#: Bytes of the anchors' vectors that are broadcast at a time.
ANCHOR_BYTES = 8 << 20
#: Scores that a task computes at a time, and candidates that wait for the next merge.
SCORES = 1 << 22
WAITING = 1 << 20

NONE = np.iinfo(np.int64).min

FOUND = "anchor int, slot int, score long, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Best:
    """The first ``size`` entries of each group, by falling score and then by rising id."""

    def __init__(self, groups: int, size: int):
        self.size = size
        self.least = np.full(groups, NONE)  # what an entry must reach to be among them
        self.kept = [np.empty(0, np.int64)] * 3
        self.waiting: list[list[np.ndarray]] = []

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.least[group]
        self.waiting.append([group[good], score[good], ids[good]])
        if sum(len(entries[0]) for entries in self.waiting) > WAITING:
            self.merge()

    def merge(self) -> list[np.ndarray]:
        """Groups, scores and ids of the entries that are first so far."""
        group, score, ids = map(np.concatenate, zip(self.kept, *self.waiting))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        last = place == self.size - 1
        self.least[group[last]] = score[last]
        self.kept, self.waiting = [part[place < self.size] for part in (group, score, ids)], []
        return self.kept


class Anchors:
    """A block of anchors: their ids, labels and vectors, and the scores of their positives once these are known."""

    def __init__(self, table: pa.Table, length: int):
        self.ids, self.labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
        self.vectors = matrix(table.column("vector").combine_chunks(), length).T.copy()
        self.reach = int(np.abs(self.vectors).max(initial=0)) * length
        self.limits = np.empty((len(self.ids), 0), np.int64)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of rows and anchors."""
        largest = int(np.abs(rows).max(initial=0)) * self.reach
        if largest < 1 << 53:
            return (rows.astype(np.float64) @ self.vectors.astype(np.float64)).astype(np.int64)
        if largest >= 1 << 56:
            raise OverflowError("inner products of these vectors don't fit into 64 bits")
        return rows @ self.vectors


def _search(rows: DataFrame, shared, length: int, positives: bool, size: int, percent: int) -> DataFrame:
    """The first ``size`` rows for each anchor (its positives), or for each of its slots (its negatives)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        limits = anchors.limits
        slots = 1 if positives else limits.shape[1]
        best = Best(len(anchors.ids) * slots, size)
        step = max(1, SCORES // max(1, len(anchors.ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, labels = (part.column(n).to_numpy() for n in (0, 1))
                scores = anchors.scores(matrix(part.column(2), length))
                alike = labels[:, None] == anchors.labels
                if positives:
                    row, anchor = np.nonzero(alike & (ids[:, None] != anchors.ids) & (scores >= best.least))
                    best.add(anchor, scores[row, anchor], ids[row])
                else:
                    row, anchor = np.nonzero(~alike & (scores <= limits[:, 0]))
                    score = scores[row, anchor]
                    slot = (limits[anchor] >= score[:, None]).sum(1) - 1
                    within = 100 * score >= percent * limits[anchor, slot]
                    best.add((anchor * slots + slot)[within], score[within], ids[row[within]])
        group, score, ids = best.merge()
        yield pa.RecordBatch.from_arrays(
            [pa.array((group // slots).astype(np.int32)), pa.array((group % slots).astype(np.int32)), pa.array(score), pa.array(ids)],
            names=["anchor", "slot", "score", "vec_id"])

    found = rows.select("vec_id", "label", "vector").mapInArrow(run, FOUND)
    first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= size)


def _bands(positives: DataFrame, found: DataFrame, slots: int, size: int, percent: int) -> DataFrame:
    """The first negatives of each positive's band, from those of the anchor's slots."""
    entry = F.struct((-F.col("score")).alias("fall"), "vec_id")
    by_slot = found.groupBy("anchor").agg(
        *(F.sort_array(F.collect_list(F.when(F.col("slot") == s, entry))).alias(f"slot_{s}") for s in range(slots)))
    merged, bands = F.slice(f"slot_{slots - 1}", 1, size), []
    for s in reversed(range(slots)):
        if s < slots - 1:
            merged = F.slice(F.concat(f"slot_{s}", merged), 1, size)
        bands.insert(0, merged)
    at = positives.join(by_slot.select("anchor", F.array(*bands).alias("bands")), "anchor").select(
        "anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(F.get("bands", F.col("place") - 1)).alias("before", "negative"))
    return at.where(-100 * F.col("negative.fall") >= percent * F.col("positive_score"))


def mine(spark: SparkSession, rows: DataFrame, is_anchor: Column, entry, positives: int = 5, negatives: int = 5,
         percent: int = 80) -> DataFrame:
    """For each anchor and each of its first positives the first negatives that reach ``percent`` of the positive's score.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; other columns don't
    matter.  ``entry`` turns an entry of a vector, as double, into a whole
    number; a score is the inner product of whole numbers.  Rows without id
    or label take no part, nor do those that ``write_vectors`` leaves out.
    Ties go to the smaller id.  A repeated id is a candidate as often as it is
    there, but only once an anchor, and never its own positive.  A positive
    whose band is empty, as any with a negative score, gives no row.
    """
    folder = fresh_work_dir(spark, "hard-negatives")
    known = rows.select("vec_id", "label", "vector").where("vec_id is not null and label is not null")
    table, length = write_vectors(spark, known, "vector", entry, f"{folder}/vectors")
    anchors = table.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*")
    blocks = max(1, -(-anchors.count() * length * 8 // ANCHOR_BYTES))
    mined = []
    for block in range(blocks):
        here = Anchors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), length)
        shared = spark.sparkContext.broadcast(here)
        _search(table, shared, length, True, positives, percent).write.parquet(f"{folder}/positives-{block}")
        found = spark.read.parquet(f"{folder}/positives-{block}")
        first = found.select("anchor", "place", "score").toArrow()
        anchor, place, score = (first.column(c).to_numpy() for c in ("anchor", "place", "score"))
        here.limits = np.full((len(here.ids), positives), NONE)
        here.limits[anchor, place - 1] = score
        shared = spark.sparkContext.broadcast(here)
        bands = _bands(found, _search(table, shared, length, False, negatives, percent), positives, negatives, percent)
        names = spark.createDataFrame(pa.table({"anchor": np.arange(len(here.ids), dtype=np.int32), "anchor_id": here.ids}))
        bands.join(F.broadcast(names), "anchor").select(
            "anchor_id", "positive_id", (F.col("before") + 1).cast("int").alias("rank"), F.col("negative.vec_id").alias("negative_id"),
            "positive_score", (-F.col("negative.fall")).alias("negative_score")).write.parquet(f"{folder}/mined-{block}")
        mined.append(f"{folder}/mined-{block}")
    return spark.read.schema(MINED).parquet(*mined)
