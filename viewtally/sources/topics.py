"""Topics as tables of envelope rows.

A topic is read from a Parquet table (or directory) whose rows are the
delivered messages: ``msg_key, value, record_ts, part_id, seq``.  A message
bus may deliver the same message more than once; such copies share
``(part_id, seq)`` and are collapsed before any job counts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.schemas import ENVELOPE
from viewtally.sources.batches import write_batch

VIEW_TOPIC = "view_log_messages"
CAMPAIGN_TOPIC = "campaign_messages"
CAMPAIGN_FILES = "campaign_file_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str, where=None) -> DataFrame:
    """Envelope rows of a topic as stored, with the envelope's column types.

    ``where`` (a condition on envelope columns, such as a record-time range)
    is applied to the scan itself, where the Parquet reader can skip data.
    """
    df = read_table(spark, tables_dir, name)
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE])
    if where is not None:
        df = df.filter(where)
    return spread_topic_scan(spark, df)


def spread_narrow_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A large topic is stored in many files and row groups, so its scan is
    already wide and is left alone.  A table held in a single row group is
    read by one task; decoding it would then use one core, so it is
    round-robin spread first.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < max(2, cores // 2):
        return df.repartition(cores)
    return df


def spread_topic_scan(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread the scan of a topic that keeps fewer tasks busy than the cluster has cores.

    A row group is read by one task, whatever its size, so a table of few large
    row groups leaves most of its splits empty and would be decoded on a few
    cores.  The rows of each split are counted first, which reads no more than
    the columns of a filter; a scan that is even is left alone.
    """
    cores = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= max(2, cores // 2):
        counts = df.groupBy(F.spark_partition_id().alias("split")).agg(F.count(F.lit(1)).alias("rows"))
        most, rows = counts.agg(F.max("rows"), F.sum("rows")).first()
        if not rows or most * min(cores, splits) < 2 * rows:
            return df
    return spread_messages(df, splits)


def spread_messages(df: DataFrame, splits: int) -> DataFrame:
    """Messages dealt evenly to all cores by their offsets, in at least two parts for each of ``splits``, so that parts stay small."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, 2 * splits), "part_id", "seq")


def distinct_messages(envelopes: DataFrame, whole: bool = False) -> DataFrame:
    """Collapse redelivered copies: one row per ``(part_id, seq)``.

    Copies are identical rows, so which copy survives does not matter.  The
    aggregate combines map-side first, then shuffles on the offset, whose
    hash spreads evenly whatever the key skew of the topic.

    ``whole`` is for readers that use all columns: whole rows are then compared,
    by hashing, where picking a text for each offset sorts all rows twice.
    Readers of a few columns do better without, as the others are not shuffled.
    """
    return envelopes.distinct() if whole else envelopes.dropDuplicates(["part_id", "seq"])


def kafka_envelope(kafka_rows: DataFrame) -> DataFrame:
    """Envelope rows from the columns of Spark's Kafka source.

    The message key and value become text, the record timestamp, partition
    and offset become ``record_ts``, ``part_id`` and ``seq``.
    """
    return kafka_rows.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp").alias("record_ts"),
        F.col("partition").cast("int").alias("part_id"),
        F.col("offset").cast("long").alias("seq"),
    )


def kafka_address(address: str) -> tuple[str, str] | None:
    """Servers and topic of an address ``kafka://<bootstrap servers>/<topic>``; None for a folder or file."""
    if not address.startswith("kafka://"):
        return None
    servers, topic = address[len("kafka://"):].split("/", 1)
    return servers, topic


def _kafka_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}


def _watched(spark: SparkSession, path: str) -> str:
    """A path for the file stream source, which watches folders; a single file is named by a glob that matches only itself."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(file) and files.getFileStatus(file).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def stream_topic(spark: SparkSession, address: str, max_files: int | None = None, max_offsets: int | None = None,
                 schema: T.StructType = ENVELOPE, published: bool = False) -> DataFrame:
    """A topic as a stream of envelope rows from its beginning.

    ``address`` is a folder or file of envelope rows, or a Kafka topic, which
    needs Spark's Kafka connector.  ``max_files`` and ``max_offsets`` bound a
    batch.  Stage topics (``published``) have their own record times and
    offsets in headers.
    """
    kafka = kafka_address(address)
    if kafka:
        reader = spark.readStream.format("kafka").options(**_kafka_options(*kafka)).option("includeHeaders", published)
        rows = (reader.option("maxOffsetsPerTrigger", max_offsets) if max_offsets else reader).load()
        return headers_envelope(rows, schema) if published else kafka_envelope(rows)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(_watched(spark, address))


def load_topic(spark: SparkSession, address: str, schema: T.StructType = ENVELOPE, published: bool = False) -> DataFrame:
    """All messages that a topic holds now, as envelope rows; ``address`` as for ``stream_topic``."""
    kafka = kafka_address(address)
    if kafka:
        rows = spark.read.format("kafka").options(**_kafka_options(*kafka)).option("includeHeaders", published).load()
        return headers_envelope(rows, schema) if published else kafka_envelope(rows)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(address)


def publish(messages: DataFrame, address: str, batch_id: int = 0, producer: str = "", in_order: bool = True) -> None:
    """Write envelope rows to a topic.

    In a folder a repeated batch replaces itself; each further ``producer`` has
    a folder of its own in it, as it counts its own batches.  Kafka may get its messages
    twice; consumers drop copies by partition and offset.  The messages of a
    partition lie in one file for each batch, in the order of their offsets,
    so a consumer that reads some files at a time keeps that order.  Unless
    ``in_order``, which suits consumers that read whatever is there, they are
    written as they lie, and no task gets a whole partition.
    """
    kafka = kafka_address(address)
    if kafka:
        kafka_records(messages).write.format("kafka").option("kafka.bootstrap.servers", kafka[0]).option("topic", kafka[1]).save()
    else:
        ordered = messages.repartition("part_id").sortWithinPartitions("part_id", "seq") if in_order else messages
        write_batch(ordered, f"{address}/{producer}".rstrip("/"), batch_id)


def kafka_records(envelopes: DataFrame) -> DataFrame:
    """Envelope rows in the shape Spark's Kafka sink writes.

    The sink sets no record timestamp, so the record time, partition and
    offset of the source message travel in headers; a consumer restores
    them with ``headers_envelope`` and deduplicates on partition and offset.
    """
    headers = F.array(
        F.struct(F.lit("record_us").alias("key"),
                 F.unix_micros("record_ts").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("part_id").alias("key"), F.col("part_id").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("seq").alias("key"), F.col("seq").cast("string").cast("binary").alias("value")),
    )
    return envelopes.select(
        F.col("msg_key").alias("key"), F.col("value"), headers.alias("headers")
    )


def headers_envelope(kafka_rows: DataFrame, schema: T.StructType = ENVELOPE) -> DataFrame:
    """Envelope rows of a stage topic, with record time and offset taken from headers."""
    def header(name):
        picked = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
        return F.get(picked, 0)["value"].cast("string")

    return kafka_rows.select(
        F.col("key").cast(schema["msg_key"].dataType).alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.timestamp_micros(header("record_us").cast("long")).alias("record_ts"),
        header("part_id").cast("int").alias("part_id"),
        header("seq").cast("long").alias("seq"),
    )
