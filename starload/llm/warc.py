"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Archives are gzip files with one member per record.  The reader divides them
into byte ranges.  A task looks for the gzip signature in its range, accepts
a place only if a WARC header can be decoded there, and then reads on, member
by member: it owns the records that start inside its range, also when they
end beyond it.

The writer stores a page as a ``response``; pages whose payload equals that
of another are ``revisit`` records, which keep the HTTP header with the
payload's length but not the payload.

Archive folders must be reachable through pyarrow (a shared disk, HDFS or an
object store).  Defined results: a NULL payload is empty; a NULL url has no
target header; a NULL id is written as an empty one and read as NULL; in urls,
control characters are percent-encoded.  Payloads are whole in memory one at a time.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import new_run_dir, shared_dir

SPLIT_BYTES = 32 << 20
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes bigint, payload binary")
_SIGNATURE, _READ_BYTES = b"\x1f\x8b\x08", 1 << 16
_BATCH_BYTES = 8 << 20
_ID = "urn:page:"


def arrow_uri(uri: str) -> str:
    """``uri`` as pyarrow knows it: the names that Hadoop gives to S3 are translated."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, url_col: str, least_bytes: int = 0) -> DataFrame:
    """Per page id, url, payload and ``refers_to``: of equal payloads the largest id's is kept, the others refer to it."""
    rows = (pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    repeated = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (rows.join(repeated, "digest", "left")
            .select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to")))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    def name(value: int | None) -> str:
        return f"<{_ID}{'' if value is None else value}>"

    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (id, url, payload, refers_to) to ``folder``, an archive per partition; returns path and bytes of each.

    Every attempt of a task writes a file of its own, and only those of the
    attempts that succeeded are listed, so a lost executor leaves no double records.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = pafs.FileSystem.from_uri(arrow_uri(folder))
        target.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        with target.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for columns in zip(*batch.columns, strict=True):
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(packer.compress(_record(*(c.as_py() for c in columns))) + packer.flush())
            written = out.tell()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([written], pa.int64())], names=["path", "bytes"])

    shared_dir(pages.sparkSession)
    return pages.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, bytes bigint").checkpoint()


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Path and bytes of the archives in a folder, without reading them."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .select("path", F.col("length").alias("bytes")))


def _next_member(file: io.BufferedReader, position: int, end: int) -> int | None:
    """Where the next WARC record starts, from ``position`` on but before ``end``."""
    while position < end:
        file.seek(position)
        data = file.read(_READ_BYTES)
        at = data.find(_SIGNATURE)
        while at >= 0 and position + at < end:
            file.seek(position + at)
            try:
                if zlib.decompressobj(31).decompress(file.read(1024), 7) == b"WARC/1.":
                    return position + at
            except zlib.error:
                pass
            at = data.find(_SIGNATURE, at + 1)
        if len(data) < _READ_BYTES:
            return None
        position += len(data) - len(_SIGNATURE) + 1
    return None


def _member(file: io.BufferedReader, position: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``position``, and where it ends."""
    file.seek(position)
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        data = file.read(_READ_BYTES)
        if not data:
            raise EOFError(f"a record is cut off at byte {position}")
        parts.append(unpacker.decompress(data))
        position += len(data)
    return b"".join(parts), position - len(unpacker.unused_data)


def _parsed(record: bytes, with_payload: bool) -> tuple:
    """A record's values in the order of RECORD_SCHEMA; a stored payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    header = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
    block = rest[:int(header["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if header.get("content-type", "").startswith("application/http") else (b"", b"", block)
    digest = header.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if header["warc-type"] == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
        size, payload = int(length[1]) if length else None, None
    else:
        size, found = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, found):
            raise ValueError(f"the payload of {header.get('warc-record-id')} does not have its digest")
        digest = found
    refers = header.get("warc-refers-to")
    return (header.get("warc-record-id", "").strip("<>"), header["warc-type"], header.get("warc-target-uri"),
            refers.strip("<>") if refers else None, digest, size, payload if with_payload else None)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = True) -> DataFrame:
    """The records of ``archives`` (path, bytes), read in ranges of ``split_bytes``; columns as in RECORD_SCHEMA."""
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for path, start in ((p.as_py(), s.as_py()) for batch in batches for p, s in zip(*batch.columns, strict=True)):
            source, inner = pafs.FileSystem.from_uri(arrow_uri(path))
            rows, waiting = [], 0
            with io.BufferedReader(source.open_input_file(inner), 1 << 20) as file:
                position = start
                while (position := _next_member(file, position, start + split_bytes)) is not None:
                    record, position = _member(file, position)
                    rows.append(_parsed(record, with_payload))
                    waiting += len(record) if with_payload else 256
                    if waiting > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, waiting = [], 0
            if rows:
                yield batch_of(rows)

    ranges = (archives.where("bytes > 0")
              .select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("bytes") - 1, F.lit(split_bytes).cast("bigint"))).alias("start")))
    return ranges.repartition(max(1, min(ranges.count(), 20_000))).mapInArrow(read, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                       least_bytes: int = 0, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read them back, with ``page_id`` and ``refers_to`` as numbers."""
    folder = new_run_dir(pages.sparkSession, "warc")
    archives = write_archives(mark_revisits(pages, id_col, payload_col, url_col, least_bytes), folder)

    def number(column: str) -> F.Column:
        return F.nullif(F.regexp_replace(column, f"^{_ID}", ""), F.lit("")).cast("bigint")

    records = read_archives(archives, with_payload=with_payload)
    return records.withColumn("page_id", number("record_id")).withColumn("refers_to", number("refers_to"))
