"""WARC archives: a parallel writer and a splittable reader.

Archives are written one per partition, each record as a gzip member of its
own. A task writes to a new file and reports it; only reported files belong
to the archive, so a task that is run again leaves no record twice.

The reader splits large archives. A task gets a byte range, scans it for the
gzip magic number, and takes a position as a record's start only if a WARC
header can be decoded there, since compressed data can hold the same bytes.
It owns the records that start in its range and reads the last one to its
end, beyond the range if need be.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.common import SMALL_ROWS, checkpointed, join_groups, map_batches, slices

MAGIC = b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id long, record_type string, uri string, refers_to long, payload_digest string, payload_bytes long, payload binary"
ID = "<urn:x-record:{}>"


def record(record_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One WARC record with its HTTP response; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"),
              ("WARC-Record-ID", ID.format("" if record_id is None else record_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if uri is not None:
        fields.append(("WARC-Target-URI", quote(uri, safe="%/:=&?~#+!$,;'@()*[]")))
    if revisit:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", ID.format(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def members(read: Callable[[int, int], bytes], start: int, end: int, chunk: int = 1 << 22,
            step: int = 1 << 14) -> Iterator[bytes]:
    """The decoded records whose gzip member starts at a byte from ``start`` to before ``end``.

    ``read(offset, length)`` returns fewer bytes only at the end of the file.
    """
    held, base, at = b"", start, start

    def more() -> bool:
        nonlocal held, base
        new = read(base + len(held), chunk)
        held, base = held[at - base:] + new, at
        return bool(new)

    def decoded() -> tuple[bytes, int] | None:
        """The content and length of the member at ``at``, or None if no record starts there."""
        inflate, content, fed = zlib.decompressobj(31), bytearray(), 0
        while not inflate.eof:
            raw = held[at - base + fed:at - base + fed + step]
            if not raw and more():
                continue
            try:
                content += inflate.decompress(raw)
            except zlib.error:
                raw = b""
            if not content.startswith(b"WARC/"[:len(content)]) or not raw and not content:
                return None
            if not raw:
                raise ValueError(f"the record at byte {at} is damaged or cut off")
            fed += len(raw)
        return bytes(content), fed - len(inflate.unused_data)

    while at < end:
        found = held.find(MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(held) - len(MAGIC) + 1)
            if not more():
                return
            continue
        at = base + found
        if at >= end:
            return
        content, length = decoded() or (b"", 1)
        if content:
            yield content
        at += length


def parsed(content: bytes) -> tuple:
    """The columns of ``RECORDS`` for one decoded record; a payload must have its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in re.findall(r"^([^:\r\n]+): *([^\r\n]*)", head.decode(), re.M)}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    number = {name: re.fullmatch(r"<urn:x-record:(-?\d+)>", fields.get(name, "")) for name in
              ("warc-record-id", "warc-refers-to")}
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not have its digest")
    size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
    record_id, refers_to = ((int(m[1]) if m else None) for m in number.values())
    return (record_id, fields["warc-type"], fields.get("warc-target-uri"), refers_to, digest, size,
            None if revisit else payload)


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``digest``, ``revisit`` and ``refers_to`` to ``record_id``, ``uri``, ``payload``.

    Of records with equal payloads of at least ``least_bytes`` bytes the one
    with the smallest id is kept in full and the others refer to it. Of
    repeated ids the first row read is kept in full; a missing id comes last.
    """
    def placed(number) -> DataFrame:
        return records.select("record_id", "uri", "payload", F.sha2("payload", 256).alias("digest"), F.struct(
            F.col("record_id").isNull().alias("last"), "record_id", number.alias("number")).alias("place"))

    def originals(rows: DataFrame) -> DataFrame:
        """The first place of each payload that occurs more than once, and how many rows share it."""
        return checkpointed(
            rows.filter(F.octet_length("payload") >= least_bytes)
            .groupBy("digest", "place").agg(F.count("*").alias("rows"))
            .groupBy("digest").agg(F.min(F.struct("place", "rows")).alias("first"), F.sum("rows").alias("n"))
            .filter("n > 1").select("digest", F.col("first.place").alias("original"), F.col("first.rows").alias("rows"), "n"))

    rows = placed(F.lit(0).cast("long"))
    firsts = originals(rows)
    if not firsts.filter("rows > 1").isEmpty():  # only numbers that never change can tell such rows apart
        rows = checkpointed(placed(F.monotonically_increasing_id()))
        firsts = originals(rows)
    revisit = F.col("original").isNotNull() & (F.col("place") != F.col("original"))
    return (join_groups(rows, firsts, ["digest"], "n", F.xxhash64("place"), few=SMALL_ROWS)
            .select("record_id", "uri", "payload", "digest", F.coalesce(revisit, F.lit(False)).alias("revisit"),
                    F.when(revisit, F.col("original.record_id")).alias("refers_to")))


def write_archives(records: DataFrame, folder: str, level: int = 3, date: str | None = None) -> list[tuple[str, int]]:
    """Write the rows of ``mark_revisits`` as ``.warc.gz`` files; returns their paths and sizes.

    ``folder`` is a path or URI that all executors share. There is one file
    per partition that has rows.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for part in slices(batch, 64):
                out = out or store.open_output_stream(path, compression=None)
                for record_id, uri, payload, digest, revisit, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                    deflate = zlib.compressobj(level, wbits=31)
                    out.write(deflate.compress(record(record_id, uri, payload, digest, refers_to, revisit, date))
                              + deflate.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [store.get_file_info(path).size]})

    return [tuple(r) for r in map_batches(records, write, "path string, size long").collect()]


def read_archives(spark: SparkSession, folder: str, files: list[tuple[str, int]] | None = None,
                  range_bytes: int = 32 << 20) -> DataFrame:
    """Read ``.warc.gz`` archives in byte ranges; one row per record, with the columns of ``RECORDS``.

    ``files`` are paths and sizes within the store of ``folder``, by default
    all archives there. A revisit has the digest and length of the payload
    it stands for and a NULL payload. No files give no rows.
    """
    if files is None:
        store, root = fs.FileSystem.from_uri(folder)
        files = [(f.path, f.size) for f in store.get_file_info(fs.FileSelector(root, recursive=True))
                 if f.path.endswith(".warc.gz")]
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = (spark.createDataFrame(files, "path string, size long").filter("size > 0").coalesce(1)
              .select("path", "size", start.alias("first")).select("path", "first", F.least(F.col("first") + range_bytes, "size")))
    tasks = ranges.repartition(max(1, sum(-(-size // range_bytes) for _, size in files)))  # a task for each range

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path, first, until in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(path) as f:
                    size, rows, held = f.size(), [], 0
                    for content in members(lambda at, n: f.read_at(min(n, max(size - at, 0)), at), first, until):
                        rows.append(parsed(content))
                        held += len(content)
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    return map_batches(tasks, scan, RECORDS)
