"""Removal of lines that many sites share.

HyperLogLog sketches of the sites of each line are merged by aggregation.
Lines whose estimate is near the limit are counted exactly.  Lines on enough
sites are boilerplate and go from every document but the first that has them,
so nothing vanishes from the corpus altogether.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.llm.batches import add_results

BLANKS = " \t\n\x0b\f\r"

#: A line on at least so many sites is boilerplate.
MIN_SITES = 5

#: Registers of a sketch, as a power of two, and three times its relative error.
SKETCH_BITS = 10
MARGIN = 0.1


def document_lines(documents: DataFrame, site: str) -> DataFrame:
    """One row for each line with text: its document (id and text hash), number from 0, site and key.

    Blanks around a line do not count.  Null and empty texts have no lines.
    """
    lines = documents.select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"), F.col(f"`{site}`").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    line = F.btrim("line", F.lit(BLANKS))
    return lines.where(line != "").select("doc", "text_hash", "line_no", "site", F.unhex(F.md5(line.cast("binary"))).alias("key"))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``key`` and ``first_doc``, the smallest id, of each line on at least ``min_sites`` sites.

    Lines without a site count for none.
    """
    spread = lines.groupBy("key").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.count("site").alias("n"), F.min("doc").alias("first_doc"))
    margin = max(1.0, MARGIN * min_sites)
    # A line with fewer rows than the limit is on fewer sites for certain.
    spread = spread.where(F.col("n") >= min_sites).select("key", "first_doc", F.hll_sketch_estimate("sites").alias("estimate"))
    near = spread.where(F.abs(F.col("estimate") - min_sites) <= margin)
    exact = (lines.join(near.select("key"), "key", "left_semi").select("key", "site").distinct()
             .groupBy("key").agg(F.count("site").alias("exact")))
    counted = near.join(exact, "key").where(F.col("exact") >= min_sites)
    return spread.where(F.col("estimate") > min_sites + margin).select("key", "first_doc").union(
        counted.select("key", "first_doc"))


def remove_shared_lines(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``row`` (all columns as they were), ``text`` without boilerplate, ``n_lines`` and ``n_removed``.

    Texts without such lines, null and empty ones too, stay as they are.
    Equal rows get equal results.
    """
    lines = document_lines(documents, site)
    shared = shared_lines(lines, min_sites)
    removed = (lines.join(shared, "key").where(~F.col("doc").eqNullSafe(F.col("first_doc")))
               .groupBy("doc", "text_hash").agg(F.collect_set("line_no").alias("removed")))
    columns = documents.columns
    whole = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("document"), "doc_id", "text",
                             F.xxhash64("text").alias("text_hash"))
    joined = whole.join(removed.withColumnRenamed("text_hash", "removed_hash"),
                        F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("text_hash") == F.col("removed_hash")), "left")

    def work(rows: pa.Array) -> list[pa.Array]:
        texts, counts, gone = [], [], []
        for text, numbers in zip(rows.field("text").to_pylist(), rows.field("removed").to_pylist()):
            lines = [] if text is None else text.split(b"\n")
            out = set(numbers or ())
            texts.append(b"\n".join([line for n, line in enumerate(lines) if n not in out]) if out else text)
            counts.append(len(lines))
            gone.append(len(out))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]

    found = add_results(joined, ["document"], F.struct(F.col("text").cast("binary").alias("text"), "removed"), T.StructType([
        T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())]), work)
    return found.select(F.col("row.document").alias("row"), "text", "n_lines", "n_removed")
