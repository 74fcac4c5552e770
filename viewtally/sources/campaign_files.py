"""Campaign CSV exports, one row per text line.

Each ``file_name`` is one CSV document whose first line is the header.  The
header names ``campaign_id``, ``network_id`` and ``campaign_name`` bind
columns by name, in any case and order.  Fields are comma separated; a
field that starts with a double quote is quoted and a doubled quote inside
it stands for one quote.  Values are trimmed, quoted ones included.

A record is kept when it has at least as many fields as its header and both
ids are base-10 integers (optional sign, leading zeros allowed) that fit in
32 bits; otherwise it is rejected with ``missing_column`` or ``bad_number``.
Blank lines are skipped.

Parsing is per line with built-in expressions; the only join is with the
small table of headers (one row per file), broadcast after a size check.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewtally.config import fresh_work_dir
from viewtally.functions.parsing import INTEGER_TEXT
from viewtally.operators.scan import BlockPlan, running_totals
from viewtally.operators.sizing import checked_broadcast
from viewtally.sources.topics import CAMPAIGN_FILES, read_table

log = logging.getLogger(__name__)

# One CSV field after a comma: a quoted field with doubled quotes inside, or
# anything up to the next comma.  Quoted text is matched without going back,
# so its length does not matter.
CSV_FIELD = r',("(?:[^"]|"")*+"|[^,]*)'

# Characters a CSV reader trims from both ends of a value (control
# characters and the space).
TRIMMED = r"^[\x00-\x20]+|[\x00-\x20]+$"

REQUIRED = ("campaign_id", "network_id", "campaign_name")


def csv_fields(line: Column) -> Column:
    """Array of the raw (still quoted, untrimmed) fields of a CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def csv_value(raw: Column) -> Column:
    """Unquote and trim one raw field."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.regexp_replace(F.when(quoted, inner).otherwise(raw), TRIMMED, "")


def read_campaign_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, CAMPAIGN_FILES)
    return lines.select(
        F.col("file_name").cast("string"), F.col("line_no").cast("int"), F.col("line").cast("string")
    ).dropDuplicates(["file_name", "line_no"])


def read_campaign_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all campaign files that ``path`` names (a file, a folder or a pattern), numbered within each file.

    A path without any file is an error; an empty file gives no line and a
    warning.  Spark cuts large files into blocks.  The lines of a block are
    numbered in the order in which they are read, and the line counts of the
    earlier blocks of its file are added, so no file has to pass through one task.
    """
    folder = fresh_work_dir(spark, "campaign-lines")
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).write.parquet(folder)
    lines = spark.read.parquet(folder)
    with_slash = lambda name: re.sub(r"^(\w+):/+", r"\1:/", name)
    found = {with_slash(row["file_name"]) for row in lines.select("file_name").distinct().toLocalIterator()}
    for name in text.inputFiles():
        if with_slash(name) not in found:
            log.warning("campaign file %s is empty", name)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines")).select(
        "file_name", "block", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return lines.join(checked_broadcast(blocks), ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no"), "line")


def _headers(lines: DataFrame) -> DataFrame:
    heads = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").alias("header"),
        F.transform(csv_fields(F.col("line")), lambda f: F.lower(csv_value(f))).alias("_names"),
    )
    cols = [F.array_position(F.col("_names"), name).cast("int").alias(f"_pos_{name}") for name in REQUIRED]
    return heads.select("file_name", "header", F.size("_names").alias("_width"), *cols)


def classify_records(lines: DataFrame) -> DataFrame:
    """Every line with its outcome.

    ``outcome`` is 'header', 'blank', 'kept', 'missing_column' or
    'bad_number'; kept lines carry ``campaign_id``, ``network_id`` and
    ``campaign_name``.
    """
    heads = checked_broadcast(_headers(lines))
    df = lines.join(heads, "file_name", "left").withColumn("_f", csv_fields(F.col("line")))

    def field(name):
        pos = F.col(f"_pos_{name}")
        return csv_value(F.get(F.col("_f"), pos - 1))

    def int_field(name):
        v = field(name)
        return F.when(v.rlike(INTEGER_TEXT), v.try_cast("int"))

    has_all = F.col("_pos_campaign_id").isNotNull() & (F.col("_pos_campaign_id") > 0)
    for name in REQUIRED[1:]:
        has_all = has_all & (F.col(f"_pos_{name}") > 0)
    has_all = F.coalesce(has_all, F.lit(False))
    blank = F.regexp_replace(F.col("line"), r"\s", "") == ""
    outcome = (
        F.when(F.col("line_no") == 1, "header")
        .when(blank, "blank")
        .when(~has_all | (F.size("_f") < F.col("_width")), "missing_column")
        .when(int_field("campaign_id").isNull() | int_field("network_id").isNull(), "bad_number")
        .otherwise("kept")
    )
    kept = outcome == "kept"
    return df.select(
        "file_name", "line_no", "line", "header",
        outcome.alias("outcome"),
        F.when(kept, int_field("campaign_id")).alias("campaign_id"),
        F.when(kept, int_field("network_id")).alias("network_id"),
        F.when(kept, field("campaign_name")).alias("campaign_name"),
    )


def campaign_records(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome") == "kept").select(
        "file_name", "line_no", "campaign_id", "network_id", "campaign_name"
    )


def campaign_record_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("outcome").isin("missing_column", "bad_number")).select(
        "file_name", "line_no", "line", F.col("outcome").alias("reason")
    )


def publish_order(records: DataFrame) -> DataFrame:
    """Number records 1, 2, 3 in order of file name, then line number.

    A global ordering would run in one task; instead each file's records
    are counted up to each line block-wise (so even one very large file is
    spread over tasks) and offset by the record counts of the files before
    it (a window over the small per-file count table).
    """
    plan = BlockPlan.from_offsets(records, ["file_name"], "line_no")
    per_file = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "file_name",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = running_totals(
        records, group_cols=["file_name"], order_cols=["line_no"], block_col="line_no",
        count_col="_within", sum_specs={}, first_specs={}, span=plan.span,
    )
    return (
        within.join(checked_broadcast(offsets), "file_name")
        .withColumn("pub_order", (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_offset", "_within")
    )


def file_summary(classified: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return classified.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(o == "blank", 1)).alias("blank_lines"),
        F.count(F.when(o == "kept", 1)).alias("kept"),
        F.count(F.when(o == "missing_column", 1)).alias("missing_column"),
        F.count(F.when(o == "bad_number", 1)).alias("bad_number"),
    )


def csv_duplicates(records: DataFrame) -> DataFrame:
    agg = records.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("network_id")).alias("network_ids"),
        F.max_by("network_id", F.struct("file_name", "line_no")).alias("last_network_id"),
    )
    return agg.filter(F.col("records") >= 2)


def published_messages(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Kept records as campaign topic messages, in publish order.

    The key is the campaign id as plain decimal text and the value its JSON
    payload; ``pub_order`` numbers messages by file name, then line number.
    A key always goes to the same partition, and offsets rise with the
    publish order.
    """
    ordered = publish_order(records)
    payload = F.struct(
        F.col("network_id").alias("networkId"),
        F.col("campaign_id").alias("campaignId"),
        F.col("campaign_name").alias("campaignName"),
    )
    key = F.col("campaign_id").cast("string")
    return ordered.select(
        "file_name",
        "line_no",
        "pub_order",
        key.alias("msg_key"),
        F.to_json(payload).alias("value"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("part_id"),
        F.col("pub_order").alias("seq"),
    )
