"""The per-network, per-minute report directory tree.

Downstream readers expect ``<base>/<network_id>/yyyy/MM/dd/HH/mm/`` folders
of Parquet files in the stored report schema.  ``partitionBy`` writes
``name=value`` folders and escapes slashes, so the tree is written by the
executors themselves: rows are shuffled by directory and each directory's
rows (one minute of one network, a bounded slice) are written by one task
with Arrow.  A file is first written under a hidden name and then moved into
place, so readers never see a partial file; its name is derived from the
caller's write tag, so replaying a write replaces the same file instead of
adding another.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import ship_package
from viewtally.operators.storage import STORED_MINUTE_FORMAT, dir_path, stored_projection
from viewtally.schemas import STORED_REPORT

DIR_SUMMARY = "dir_path string, rows long, views long"

# Folder levels under the base path: network, year, month, day, hour, minute.
DIR_LEVELS = r"(-?[0-9]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]+$"


def _arrow_schema():
    import pyarrow as pa

    return pa.schema(
        [
            pa.field("campaignId", pa.int32(), nullable=False),
            pa.field("networkId", pa.int32(), nullable=False),
            pa.field("minuteTimestamp", pa.string(), nullable=False),
            pa.field("avgDuration", pa.float64(), nullable=False),
            pa.field("viewCount", pa.int32(), nullable=False),
        ]
    )


def _qualified(spark: SparkSession, base: str) -> str:
    """``base`` with its file system, so that the executors write where Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _file_system(base: str):
    from pyarrow import fs

    if base.startswith("file:"):
        return fs.LocalFileSystem(), "/" + base.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(base)


def _directory_writer(base: str, file_stem: str):
    """Pandas function writing one directory's rows as one Parquet file."""

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        import pyarrow as pa
        import pyarrow.parquet as pq

        if pdf.empty:
            return pd.DataFrame({"dir_path": [], "rows": [], "views": []})
        rel = str(pdf["dir_path"].iloc[0])
        pdf = pdf[pdf["viewCount"].notna()]
        stored = pdf[[f.name for f in STORED_REPORT.fields]]
        table = pa.Table.from_pandas(stored, schema=_arrow_schema(), preserve_index=False)
        filesystem, root = _file_system(base)
        folder = f"{root.rstrip('/')}/{rel}"
        filesystem.create_dir(folder, recursive=True)
        digest = hashlib.sha1(rel.encode()).hexdigest()[:12]
        name = f"{file_stem}-{digest}.parquet"
        hidden = f"{folder}/.{name}.inprogress"
        pq.write_table(table, hidden, filesystem=filesystem)
        filesystem.move(hidden, f"{folder}/{name}")
        return pd.DataFrame(
            {"dir_path": [rel], "rows": [len(pdf)], "views": [int(pdf["viewCount"].sum())]}
        )

    return write


def _spread(rows: DataFrame) -> DataFrame:
    """Hash the rows by folder into a fixed number of partitions.

    Each folder's rows are small, so adaptive execution would coalesce the
    shuffle into very few tasks and write every folder from one Python
    worker; an explicit partition count keeps the writers parallel, and the
    grouping reuses this partitioning without another shuffle.
    """
    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(n, "dir_path")


def write_minute_files(report: DataFrame, base: str, write_tag: str) -> DataFrame:
    """Write report rows into their network-minute folders under ``base``.

    Returns one row per folder written (``dir_path, rows, views``); the
    DataFrame is lazy, and the files are written when it is evaluated.
    ``write_tag`` names the files: the same tag rewrites the same files.  A row
    without a ``view_count`` only names its folder, whose file is then written
    even if no other row belongs there.
    """
    ship_package(report.sparkSession)
    base = _qualified(report.sparkSession, base)
    rows = stored_projection(
        report.select("campaign_id", "network_id", "minute_ts", "avg_duration", "view_count")
    ).withColumn("dir_path", dir_path(F.col("networkId"), F.to_timestamp("minuteTimestamp", STORED_MINUTE_FORMAT)))
    return _spread(rows).groupBy("dir_path").applyInPandas(
        _directory_writer(base, f"part-{write_tag}"), DIR_SUMMARY
    )


def read_minute_files(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row under ``base`` at any depth, with the folder it came from."""
    df = (
        spark.read.schema(STORED_REPORT)
        .option("recursiveFileLookup", "true")
        .parquet(base)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    parts = [F.regexp_extract("_file", DIR_LEVELS, i) for i in range(1, 7)]
    minute_text = F.concat(parts[1], F.lit("-"), parts[2], F.lit("-"), parts[3], F.lit(" "),
                           parts[4], F.lit(":"), parts[5])
    return df.select(
        parts[0].cast("int").alias("dir_network_id"),
        F.to_timestamp(minute_text, "yyyy-MM-dd HH:mm").alias("dir_minute_ts"),
        F.concat_ws("/", *parts).alias("dir_path"),
        *[f.name for f in STORED_REPORT.fields],
    )


def directory_summary(stored: DataFrame) -> DataFrame:
    """Rows and views per folder of a tree read by ``read_minute_files``."""
    return stored.groupBy("dir_path").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("viewCount").cast("long").alias("views")
    )


def compact_minute_files(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Rewrite the tree's rows as a dataset partitioned by network and day.

    ``out`` is a new folder.  The rows of a network-day are spread over up to
    eight files by campaign.
    """
    stored = read_minute_files(spark, base).select(
        *[f.name for f in STORED_REPORT.fields],
        F.to_date(F.substring("minuteTimestamp", 1, 10)).alias("report_date"),
    )
    spread = stored.repartition("networkId", "report_date", F.pmod(F.hash("campaignId"), F.lit(8)))
    spread.write.partitionBy("networkId", "report_date").parquet(out)
    return spark.read.parquet(out).select(*[f.name for f in STORED_REPORT.fields], "report_date")


SNAPSHOT_SUMMARY = "dir_path string, snapshots long"


def _snapshot_writer(base: str):
    """Pandas function writing one snapshot file per revision of one directory."""

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        import pyarrow as pa
        import pyarrow.parquet as pq

        rel = str(pdf["dir_path"].iloc[0])
        ordered = pdf.sort_values(["seq", "part_id"], kind="stable")
        stored = ordered[[f.name for f in STORED_REPORT.fields]].reset_index(drop=True)
        filesystem, root = _file_system(base)
        table = pa.Table.from_pandas(stored, schema=_arrow_schema(), preserve_index=False)
        folder = f"{root.rstrip('/')}/{rel}"
        filesystem.create_dir(folder, recursive=True)
        for n, (seq, part) in enumerate(zip(ordered["seq"].tolist(), ordered["part_id"].tolist()), 1):
            name = f"snapshot-{seq:020d}-{part:05d}.parquet"
            hidden = f"{folder}/.{name}.inprogress"
            pq.write_table(table.slice(0, n), hidden, filesystem=filesystem)
            filesystem.move(hidden, f"{folder}/{name}")
        return pd.DataFrame({"dir_path": [rel], "snapshots": [len(stored)]})

    return write


def write_snapshots(revisions: DataFrame, base: str) -> DataFrame:
    """Cumulative snapshots for readers of full-list files: each revision rewrites its directory's list as a new file.

    The list of a network-minute directory holds its revisions in offset
    order, duplicates kept; the file written for a revision holds the list
    up to it and is named by the revision's offset, so replays rewrite the
    same files.  A directory of n revisions holds n files and n(n+1)/2
    rows, which is why the default store keeps only the latest rows.
    """
    ship_package(revisions.sparkSession)
    base = _qualified(revisions.sparkSession, base)
    rows = revisions.select(
        "seq",
        "part_id",
        F.col("campaign_id").cast("int").alias("campaignId"),
        F.col("network_id").cast("int").alias("networkId"),
        F.date_format("minute_ts", STORED_MINUTE_FORMAT).alias("minuteTimestamp"),
        F.col("avg_duration").cast("double").alias("avgDuration"),
        F.col("view_count").cast("int").alias("viewCount"),
        dir_path(F.col("network_id"), F.col("minute_ts")).alias("dir_path"),
    )
    return _spread(rows).groupBy("dir_path").applyInPandas(_snapshot_writer(base), SNAPSHOT_SUMMARY)


def snapshot_summary(spark: SparkSession, base: str, revisions: DataFrame) -> DataFrame:
    """Per directory: snapshot files, rows across them and latest rows mapped there."""
    stored = (
        spark.read.schema(STORED_REPORT).option("recursiveFileLookup", "true").parquet(base)
        .select(F.col("_metadata.file_path").alias("_file"))
    )
    folder = F.regexp_extract("_file", r"(-?[0-9]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]+$", 1)
    files = stored.groupBy(folder.alias("dir_path")).agg(
        F.countDistinct("_file").alias("snapshots"), F.count(F.lit(1)).alias("snapshot_rows")
    )
    latest = revisions.groupBy("msg_key", "window_start").agg(
        F.max_by(F.struct("network_id", "minute_ts"), F.struct("seq", "part_id")).alias("_l")
    )
    latest_dirs = latest.groupBy(dir_path(F.col("_l.network_id"), F.col("_l.minute_ts")).alias("dir_path")).agg(
        F.count(F.lit(1)).alias("latest_rows")
    )
    return files.join(latest_dirs, "dir_path", "left").select(
        "dir_path", "snapshots", "snapshot_rows",
        F.coalesce(F.col("latest_rows"), F.lit(0)).cast("long").alias("latest_rows"),
    )
