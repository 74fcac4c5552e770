"""Web archives: write captures as WARC records and merge their indexes.

Pages become WARC records; a payload that occurs more than once is stored
once, and the other captures refer to it.  Reading an archive gives a run of
index entries sorted by URL key and time.  The runs are dealt out by ranges of
that order, and each range merges its part of all runs with a loser tree, so
the partitions together are one global order of capture histories.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.config import fresh_work_dir
from viewtally.llm.parcels import arrow_schema

RECORD_END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Records in one archive file at most, so that a task can read any archive back.
ARCHIVE_RECORDS = 10_000

#: Capture time of page 0; page ids count the captures of a crawl, one a second.
CRAWL_START = 1_704_067_200

ENTRY = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string,"
         " record_type string, refers_to long, archive string, record_start long")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 characters: five hexadecimal digits make four of them.

    The digest is bound as an array's element, so that it is computed once.
    """
    def encoded(digits: Column) -> Column:
        groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
        return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)

    return F.get(F.transform(F.array(F.sha1(payload)), encoded), F.lit(0))


def with_references(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload``, ``payload_digest`` and ``refers_to``.

    Of captures with equal payloads of at least ``min_bytes`` bytes the one
    with the largest id holds the payload; the others refer to it.
    """
    captures = pages.withColumn("payload", F.coalesce("html", F.lit(""))).withColumn("payload_digest", base32_sha1(F.col("payload").cast("binary")))
    repeated = (captures.where(F.octet_length("payload") >= min_bytes).groupBy(F.col("payload_digest").alias("_digest"))
                .agg(F.max("page_id").alias("_holder"), F.count("*").alias("_n")).where("_n > 1"))
    joined = captures.join(repeated, F.col("payload_digest") == F.col("_digest"), "left")
    return joined.withColumn("refers_to", F.when(F.col("_holder") != F.col("page_id"), F.col("_holder"))).drop("_digest", "_holder", "_n")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Write a WARC record for each page to compressed archives in ``folder``.

    Needs ``page_id``, ``url`` and ``html``; a null payload is empty, a null
    URL too, and blanks in a URL are written as %20.  A revisit keeps the HTTP
    header, and with it the payload's length, but no payload.
    """
    rows = with_references(pages, min_bytes)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "payload")).otherwise(http)
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.coalesce("page_id", F.lit(-1))),
        F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.timestamp_seconds(F.lit(CRAWL_START) + F.coalesce("page_id", F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest", F.lit("\r\n"),
        F.when(F.col("refers_to").isNull(), "").otherwise(F.concat(
            F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), record_id(F.coalesce("refers_to", F.lit(-1))))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "))
    (rows.select(F.concat(header, F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(folder))


def _fields(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.decode().lower(): value.strip().decode() for name, _, value in pairs}


def records(compressed: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(start, header fields, block) of each record of an archive, which is unpacked piece by piece."""
    unpack, data, start, fed = zlib.decompressobj(31), bytearray(), 0, 0

    def fill(size: int) -> bool:
        nonlocal fed
        while len(data) < size and (fed < len(compressed) or unpack.unconsumed_tail):
            piece = unpack.unconsumed_tail
            if not piece:
                piece, fed = compressed[fed:fed + 65536], fed + 65536
            data.extend(unpack.decompress(piece, 1 << 20))
        return len(data) >= size

    while fill(1):
        size = 4096
        while (end := data.find(b"\r\n\r\n")) < 0:
            if not fill(size):
                raise ValueError(f"record at {start} has no end of its header")
            size *= 2
        fields = _fields(bytes(data[:end]))
        total = end + 4 + int(fields["content-length"]) + len(RECORD_END)
        if not fill(total):
            raise ValueError(f"record at {start} is cut off")
        yield start, fields, bytes(data[end + 4:total - len(RECORD_END)])
        del data[:total]
        start += total


def url_key(url: str) -> str:
    """Host parts from the last to the first, then path and query, so that a site's pages stand together."""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _page_number(record_id: str | None) -> int | None:
    return int(record_id.strip("<>").rpartition(":")[2]) if record_id else None


def archive_run(archive: str, compressed: bytes) -> list[dict]:
    """Index entries of one archive, sorted by URL key, time and page.

    The digest of a stored payload is computed anew and must be the one in its
    header.
    """
    run = []
    for start, fields, block in records(compressed):
        head, _, payload = block.partition(b"\r\n\r\n")
        digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
        length = int(_fields(head)["content-length"])
        if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (length, digest):
            raise ValueError(f"the payload of the record at {start} in {archive} is damaged")
        run.append({
            "url_key": url_key(fields["warc-target-uri"]), "captured_at": fields["warc-date"],
            "page_id": _page_number(fields["warc-record-id"]), "payload_bytes": length, "payload_digest": digest,
            "record_type": kind, "refers_to": _page_number(fields.get("warc-refers-to")), "archive": archive, "record_start": start})
    run.sort(key=_order)
    return run


def _order(entry: dict) -> tuple[str, str, int]:
    return entry["url_key"], entry["captured_at"], entry["page_id"]


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    Each inner node remembers the run that lost there; the next entry of the
    winner's run plays only against the losers on its way up.
    """
    count = len(runs)
    places = [0] * count
    last = (1,)
    key = lambda run: (0, _order(runs[run][places[run]]), run) if places[run] < len(runs[run]) else last + ((), run)

    def play(node: int) -> int:
        if node >= count:
            return node - count
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if keys[a] < keys[b] else (b, a)
        return winner

    keys, losers = [key(run) for run in range(count)], [0] * count
    winner = play(1) if count > 1 else 0
    while count and keys[winner][0] == 0:
        yield runs[winner][places[winner]]
        places[winner] += 1
        keys[winner] = key(winner)
        node = (winner + count) // 2
        while node:
            if keys[losers[node]] < keys[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of all archives in ``folder``; partitions and their rows are in order of URL key and time."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                run = archive_run(batch.column("path")[row].as_py().rpartition("/")[2], batch.column("content")[row].as_py())
                if run:
                    yield pa.RecordBatch.from_pylist([entry | {"run_place": n} for n, entry in enumerate(run)], runs_schema)

    entry_schema = arrow_schema(ENTRY)
    runs_schema = entry_schema.append(pa.field("run_place", pa.int32()))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[dict]] = {}
        for batch in batches:
            for entry in batch.to_pylist():
                del entry["run_place"]
                runs.setdefault(entry["archive"], []).append(entry)
        part = []
        for entry in merge_runs(list(runs.values())):
            part.append(entry)
            if len(part) == 10_000:
                yield pa.RecordBatch.from_pylist(part, entry_schema)
                part = []
        yield pa.RecordBatch.from_pylist(part, entry_schema)

    runs = archives.mapInArrow(read, f"{ENTRY}, run_place int")
    return (runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("archive", "run_place")
            .mapInArrow(merge, ENTRY))


def archive_pages(spark: SparkSession, pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive the pages in the shared work folder and return the merged index of what was written."""
    folder = fresh_work_dir(spark, "archives")
    write_archives(pages, folder, min_bytes)
    return capture_index(spark, folder)
