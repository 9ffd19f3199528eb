"""WARC archives: a writer with revisit records and a splittable reader.

Archives are gzip files with one member per record.  A reader task gets a byte
range of a file, looks for gzip magic, accepts a candidate when it decodes to a
WARC header, and owns the records whose member starts inside its range, reading
past the end to finish the last one.  So one large archive feeds many tasks.
"""

from __future__ import annotations

import base64
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
READ_BLOCK = 1 << 20
FEED = 1 << 14
FILE_BYTES = 1 << 30
_ID = "urn:page:"


def open_store(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and inner path of a folder or file, given as a path or URI."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def format_record(
    record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str, level: int = 3
) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the response it repeats."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"{_ID}{record_id}",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and block of a decoded record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return fields, rest[: int(fields.get("content-length", len(rest)))]


def records_in_range(read: Callable[[int, int], bytes], start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip member starts in [start, end); ``read(position, size)`` returns b"" past the file."""
    base, data, at = start, b"", 0
    while True:
        spot = data.find(MAGIC, at)
        if spot < 0:
            rest = data[max(at, len(data) - 2) :]
            base += len(data) - len(rest)
            more = read(base + len(rest), READ_BLOCK) if base < end else b""
            if not more:
                return
            data, at = rest + more, 0
            continue
        if base + spot >= end:
            return
        unpacker, parts, size, fed = zlib.decompressobj(31), [], 0, spot
        try:
            while not unpacker.eof:
                if fed == len(data):
                    more = read(base + fed, READ_BLOCK)
                    if not more:
                        break
                    base, data, fed, spot = base + spot, data[spot:] + more, fed - spot, 0
                chunk = data[fed : fed + FEED]
                parts.append(unpacker.decompress(chunk))
                size += len(parts[-1])
                fed += len(chunk)
                if size >= 5 and not b"".join(parts[:6])[:5] == b"WARC/":
                    break
        except zlib.error:
            parts = []
        if unpacker.eof and parts and (record := b"".join(parts)).startswith(b"WARC/"):
            at = fed - len(unpacker.unused_data)
            yield record
        else:
            at = spot + 1


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    date: str | None = None,
) -> DataFrame:
    """Write one record per page into gzip archives under ``folder`` and return their ``path`` and ``size``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is a response and the others are revisits of it.  A null
    payload counts as empty.  Every task attempt writes files of its own name;
    the returned list, kept under ``folder`` too, names only those of finished
    tasks, so lost executors leave no doubled records.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"), body.alias("body"))
    rows = rows.withColumn("sha", F.sha1("body"))
    large = rows.where(F.octet_length("body") >= least_bytes).select("id", "sha")
    firsts = large.groupBy("sha").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    revisits = large.join(firsts, "sha").where("id > first").select("id", "sha", "first").distinct()
    marked = rows.join(revisits, ["id", "sha"], "left")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        out, path, size, done = None, "", 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = posixpath.join(root, f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(path, compression=None), 0
                digest = base64.b32encode(bytes.fromhex(row["sha"])).decode()
                size += out.write(format_record(row["id"], row["url"], row["body"], digest, row["first"], date))
                if size >= FILE_BYTES:
                    out.close()
                    done.append((path, size))
                    out = None
        if out is not None:
            out.close()
            done.append((path, size))
        names, sizes = zip(*done) if done else ((), ())
        names = [posixpath.join(folder, posixpath.basename(name)) for name in names]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["path", "size"])

    open_store(folder)[0].create_dir(open_store(folder)[1], recursive=True)
    strings = marked.select(F.col("id").cast("string"), "url", "body", "sha", F.col("first").cast("string"))
    strings.mapInArrow(written, "path string, size long").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def read_archives(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Records of the archives listed in ``files`` (path, size), read in ranges of ``split_bytes``.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_digest`` and ``payload_bytes`` of the full payload, and ``payload``
    (null for revisits).
    """
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start")
    ranges = files.where("size > 0").select("path", starts)
    # A fixed number of partitions: range rows are so small that Spark would join them all into one task.
    spread = ranges.repartition(max(ranges.count(), 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as source:
                    size = source.size()
                    rows, held = [], 0

                    def fetch(at: int, n: int, source=source, size=size) -> bytes:
                        return source.read_at(min(n, size - at), at) if at < size else b""

                    for record in records_in_range(fetch, start, start + split_bytes):
                        rows.append(_described(*parse_record(record)))
                        held += len(record)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    return spread.mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, url string, "
        "payload_digest string, payload_bytes long, payload binary",
    )


_RECORDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("url", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _described(fields: dict[str, str], block: bytes) -> dict:
    """A result row; size and digest of a response are taken from the payload itself."""
    row = {
        "record_id": fields["warc-record-id"].strip("<>").removeprefix(_ID),
        "record_type": fields["warc-type"],
        "refers_to": fields["warc-refers-to"].strip("<>").removeprefix(_ID) if "warc-refers-to" in fields else None,
        "url": fields.get("warc-target-uri"),
    }
    if row["record_type"] == "revisit":
        digest, size, payload = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["x-payload-length"]), None
    else:
        payload = block.partition(b"\r\n\r\n")[2]
        digest, size = base64.b32encode(sha1(payload).digest()).decode(), len(payload)
    return row | {"payload_digest": digest, "payload_bytes": size, "payload": payload}


def archive_pages(pages: DataFrame, folder: str, key: str = "page_id") -> DataFrame:
    """Write all pages to archives under ``folder``, read them back and describe every record by its page key.

    Returns key, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to`` (the response's key for revisits).
    Repeated rows keep one record each; an empty table gives an empty result.
    """
    kind = pages.schema[key].dataType
    records = read_archives(write_archives(pages, folder, key))
    return records.select(
        F.col("record_id").cast(kind).alias(key),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
