"""Web archives: writing pages as WARC records and reading archives back in splits.

Every record is a gzip member of its own.  A reading task gets a byte range of a file, scans it for the gzip
magic, and takes a place as the start of a record only if the member there decodes to a WARC header.  It owns
the records that start inside its range and reads the last one past the end, so every record is read once.

Payloads that occur more than once are stored once: the record with the smallest id holds the payload, the
others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.files import located, make_folder
from logweave.session import read_table, work_dir

MAGIC = b"\x1f\x8b\x08"
GZIP = 31
READ_BYTES = 1 << 20
SPLIT_BYTES = 16 << 20
#: A file is closed and a new one begun when it has reached this size.
FILE_BYTES = 1 << 30
#: Reading tasks at most; each has a split if there are fewer.
LARGEST_SPREAD = 20_000
URN = "urn:record:"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
           "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{URN}{quote(record_id, safe='')}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {quote(uri, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{URN}{quote(refers_to, safe='')}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _urn(value: str | None) -> str | None:
    return None if value is None else unquote(value.strip("<>").removeprefix(URN))


def decode_record(raw: bytes) -> tuple:
    """Values of the RECORDS columns for one decompressed record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", "0"))]
    http, _, body = block.partition(b"\r\n\r\n")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        size, payload = int(_fields(http).get("content-length", "0")), None
    else:
        size, payload, digest = len(body), body, payload_digest(body)
    return (_urn(fields.get("warc-record-id")), kind, fields.get("warc-target-uri"),
            _urn(fields.get("warc-refers-to")), size, digest, payload)


def _starts_record(data: bytes) -> bool:
    """Whether a gzip member that decodes to a WARC header begins at the start of ``data``."""
    try:
        return zlib.decompressobj(GZIP).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def split_records(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Decompressed records that start in [start, stop) of an archive; damaged members are passed over."""
    file.seek(start)
    place, data = start, b""
    while place < stop:
        at = data.find(MAGIC)
        while at < 0 or len(data) - at < 512:
            more = file.read(READ_BYTES)
            if not more:
                break
            gone = at if at >= 0 else max(0, len(data) - 2)
            place, data = place + gone, data[gone:] + more
            at = data.find(MAGIC)
        if at < 0 or place + at >= stop:
            return
        place, data = place + at, data[at:]
        if not _starts_record(data[:512]):
            place, data = place + 1, data[1:]
            continue
        member, parts, fed, chunk = zlib.decompressobj(GZIP), [], 0, data
        try:
            while True:
                parts.append(member.decompress(chunk))
                fed += len(chunk)
                if member.eof:
                    break
                chunk = file.read(READ_BYTES)
                if not chunk:
                    return
        except zlib.error:
            place, data = place + 1, data[1:]
            file.seek(place + len(data))
            continue
        yield b"".join(parts)
        place, data = place + fed - len(member.unused_data), member.unused_data


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row into new archives in ``folder``; returns their list (``path``, ``size``).

    Payloads of at least ``least_bytes`` that are equal are stored once.  A null payload is empty, a null URI
    is left out, and a row with a null id is a response of its own that nothing refers to.  Rows with equal
    ids keep a record each.  Files of failed tasks may stay in the folder but never get into the list.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("_id"), F.col(uri_col).cast("string").alias("_uri"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary")).alias("_payload"))
    rows = rows.withColumn("_digest", F.sha1("_payload"))
    known = rows.where(F.col("_id").isNotNull() & (F.octet_length("_payload") >= least_bytes)).select("_id", "_digest")
    first = (known.groupBy("_digest").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_times"))
             .where("_times > 1"))
    again = (known.join(first, "_digest").where("_id != _first").select("_id", "_digest", "_first")
             .distinct())
    records = rows.join(again, ["_id", "_digest"], "left").select(
        F.coalesce(F.col("_id").cast("string"), F.lit("")).alias("_id"), "_uri", "_payload",
        F.col("_first").cast("string").alias("_first"))
    make_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
        done: list[tuple[str, int]] = []
        file, path = None, ""
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                if file is None:
                    path = f"{folder}/{name}-{len(done)}.warc.gz"
                    system, plain = located(path)
                    file = system.open_output_stream(plain, compression=None)
                file.write(encode_record(record_id.as_py(), uri.as_py(), payload.as_py(), refers_to.as_py(), date))
                if file.tell() >= FILE_BYTES:
                    done.append((path, file.tell()))
                    file.close()
                    file = None
        if file is not None:
            done.append((path, file.tell()))
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([s for _, s in done], pa.int64())], ["path", "size"])

    records.mapInArrow(run, "path string, size bigint").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives listed in ``files`` (``path``, ``size``), read in splits of bounded size."""
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    ranges = ranges.repartition(min(max(ranges.count(), 1), LARGEST_SPREAD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, plain = located(path)
                held, size = [], 0
                with system.open_input_file(plain) as file:
                    for raw in split_records(file, start, start + split_bytes):
                        held.append(decode_record(raw))
                        size += len(raw)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
                            held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)

    return ranges.mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read them back, and report every record without its payload."""
    files = write_archives(read_table(spark, folder, "pages"), work_dir(spark, "archives"))
    return read_archives(files).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
