"""Write web pages to WARC archives and read them back as a table of chunks.

A record's payload is read as rows of bounded size, numbered per record, each
with the SHA-1 of the payload so far.  The last row's digest is that of the
whole payload, so even a payload of many gigabytes is never held at once.
Archives are written and read by the executors in a folder they all share.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasefunnel.session import checkpoint_root, settle, settle_compactly

LEAST_REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
BROADCAST_PAYLOADS = 500_000  # about 50 MB
CHUNK_SCHEMA = "page_id long, record_type string, refers_to long, chunk int, n_bytes int, sha1_so_far string, total_bytes long, last boolean, declared_sha1 string"


def _headers(page_id: int | None, url: str | None, refers_to: int | None, size: int, digest: str, date: str) -> tuple[bytes, bytes]:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or 'about:blank')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *fields, "", ""]).encode(), http


def shared_store(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it.  Spark's ``s3a://`` and ``s3n://`` are ``s3://`` to PyArrow."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = shared_store(folder)
        store.create_dir(root, recursive=True)
        out, path, records = None, "", 0

        def finish() -> Iterator[pa.RecordBatch]:
            if out is not None:
                out.close()
                yield pa.RecordBatch.from_pydict({"path": pa.array([path]), "records": pa.array([records], pa.int64())})

        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    yield from finish()
                    # A name of its own for each attempt: a retried task never meets the files of a lost one.
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                page_id, url, payload, digest, refers_to = (batch.column(c)[i].as_py() for c in ("page_id", "url", "payload", "digest", "refers_to"))
                head, http = _headers(page_id, url, refers_to, len(payload), digest, date)
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(pack.compress(head + http))
                if refers_to is None:
                    out.write(pack.compress(payload))
                out.write(pack.compress(b"\r\n\r\n") + pack.flush())
                records += 1
        yield from finish()

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record; return the list of archives.

    Of pages with equal payloads of at least 1,000 bytes, those with the largest ``page_id`` are responses and the
    others revisits of it; every smaller page is a response.  NULL html is an empty payload.  A page without an id
    is a response.  ``folder`` must be shared by all executors.  The list (``path``, ``records``) is written by
    Spark, so it names each finished archive once, also after lost executors.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = settle_compactly(
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
        .drop("copies")
    )
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_PAYLOADS else repeated
    planned = rows.join(repeated, "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to")
    records = planned.select(F.col("page_id").cast("long"), "url", "payload", "digest", refers_to.cast("long").alias("refers_to"))
    return settle(records.mapInArrow(_writer(folder, date), "path string, records long"))


def _inflated(stream, chunk_bytes: int) -> Iterator[bytes | None]:
    """Pieces of the records in a gzip file of one member per record; ``None`` ends a record."""
    unpack, data = zlib.decompressobj(31), b""
    while data := data or stream.read(chunk_bytes):
        piece = unpack.decompress(data, chunk_bytes)
        data = unpack.unconsumed_tail
        if piece:
            yield piece
        if unpack.eof:
            data = unpack.unused_data
            unpack = zlib.decompressobj(31)
            yield None


def record_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of the chunk table for the records of one archive, in order, and each chunk's bytes."""
    pieces = _inflated(stream, chunk_bytes)
    for piece in pieces:
        buffer = piece or b""
        while buffer.count(b"\r\n\r\n") < 2 and (piece := next(pieces)) is not None:
            buffer += piece
        head, http, buffer = buffer.split(b"\r\n\r\n", 2)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
        left = int(fields["Content-Length"]) - len(http) - 4
        declared = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        sha1, total, chunk = hashlib.sha1(), 0, 0
        while True:
            while piece is not None and len(buffer) < min(left, chunk_bytes):
                piece = next(pieces)
                buffer += piece or b""
            data, buffer = buffer[: min(left, chunk_bytes)], buffer[min(left, chunk_bytes) :]
            left -= len(data)
            total += len(data)
            sha1.update(data)
            if left and not data or not left and fields["WARC-Type"] == "response" and sha1.hexdigest() != declared:
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            yield (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), chunk, len(data), sha1.hexdigest(), total, not left, declared), data
            chunk += 1
            if not left:
                break
        while piece is not None:
            piece = next(pieces)


def _reader(folder: str, chunk_bytes: int, with_data: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = shared_store(folder)
        names = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")] + ["data"] * with_data
        types = [pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.bool_(), pa.string()] + [pa.binary()] * with_data

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for row, data in record_chunks(stream, chunk_bytes):
                        rows.append((*row, data) if with_data else row)
                        held += len(data)
                        if len(rows) >= 4096 or held >= 8 * CHUNK_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                if rows:
                    yield packed(rows)

    return read


def read_chunks(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of the listed ``archives``: one row per record and chunk, with the bytes if ``with_data``.

    ``sha1_so_far`` and ``total_bytes`` cover the payload up to and including the chunk; a response whose digest
    differs from the declared one is an error.  An empty payload, as of a revisit, has one empty chunk.
    """
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(_reader(folder, chunk_bytes, with_data), CHUNK_SCHEMA + ", data binary" * with_data)


def archived_payloads(chunks: DataFrame) -> DataFrame:
    """Size and digest of every record's whole payload; those of a revisit come from the response it refers to."""
    records = settle(chunks.where("last").select("page_id", "record_type", "refers_to", "total_bytes", "declared_sha1"))
    payload = [F.col("total_bytes").alias("payload_bytes"), F.col("declared_sha1").alias("payload_digest")]
    responses = records.where("record_type = 'response'").select("page_id", *payload, "record_type", "refers_to")
    originals = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = records.where("record_type = 'revisit'").withColumnRenamed("declared_sha1", "payload_digest")
    resolved = revisits.drop("total_bytes").join(originals, ["refers_to", "payload_digest"])
    return responses.union(resolved.select(responses.columns))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every row of the table ``pages`` to archives, read them back, and report each page's payload."""
    shared = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), shared)
    return archived_payloads(read_chunks(archives, shared, with_data=False))
