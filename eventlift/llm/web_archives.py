"""Web archives whose records can be read one by one.

Crawlers often gzip a whole archive as one stream, which must be inflated from its start to reach
any record.  The normaliser inflates such a file once, writes every record as a gzip member of its
own, and lists the members in an index: file, offset and length.  A reader then fetches any record
with one ranged read.

Archives are written by tasks under names that no other attempt uses.  An archive counts only when
the table of written archives names it, so a lost executor or a repeated task leaves no record
twice and none half-written.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlift.llm.saved import saved
from eventlift.sources.storage import fresh_dir

#: Bytes of payload after which a task begins another archive.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
#: Tasks that archives are dealt to; beyond that, a task gets several.
MOST_TASKS = 10_000
END = b"\r\n\r\n"

INDEX = "path string, offset bigint, length bigint, record_id string, record_type string, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: datetime | None = None) -> bytes:
    """A response record, or a revisit record without the payload when another record holds it; ``date`` is now by default."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v).encode() + b"\r\n" + block + END


def header_fields(head: bytes) -> dict[str, str]:
    """Named fields of a record or HTTP header; names are lower-cased."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an inflated archive: its header fields and all of its bytes."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            part = next(stream, None)
            if part is None:
                return False
            held.extend(part)
        return True

    while fill(1):
        at = 0
        while (stop := held.find(END, at)) < 0:
            at = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends within a record's header")
        fields = header_fields(bytes(held[:stop]))
        size = stop + 4 + int(fields["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends within a record")
        yield fields, bytes(held[:size])
        del held[:size]


def inflated(file: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file, of one member or of many, in pieces of bounded size."""
    inflate, data = zlib.decompressobj(31), b""
    while data := data or file.read(READ_BYTES):
        if inflate.eof:
            inflate = zlib.decompressobj(31)
        part = inflate.decompress(data, READ_BYTES)
        data = inflate.unconsumed_tail or inflate.unused_data
        if part:
            yield part
    if not inflate.eof and (rest := inflate.flush()):
        yield rest


def gzip_member(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with their payload and, where another page holds the same payload, that page in ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest ``page_id`` is the original.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    originals = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
    # Only payloads that occur more than once are looked up.  Saving them lets Spark split a payload with very many copies.
    repeated = saved(originals.where("copies > 1").select("sha1", "original"))
    return rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "payload", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to")
    )


def dealt_by_archive(rows: DataFrame) -> DataFrame:
    """Rows about archives, dealt to as many tasks as there are archives: the rows are short, but the archives aren't."""
    archives = rows.select("path").distinct().count()
    return rows.repartition(min(max(archives, 1), MOST_TASKS), "path")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as whole-file gzip archives under ``folder``; one row, ``path``, for each archive."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        paths, out, deflate, size = [], None, None, 0

        def close() -> None:
            if out is not None:
                out.write(deflate.flush())
                out.close()

        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size >= ARCHIVE_BYTES:
                    close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, deflate, size = store.open_output_stream(f"{base}/{paths[-1]}", compression=None), zlib.compressobj(6, zlib.DEFLATED, 31), 0
                payload = row["payload"]
                out.write(deflate.compress(record(row["page_id"], row["url"], payload, payload_digest(payload), row["refers_to"])))
                size += len(payload)
        close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return saved(pages.mapInArrow(write, "path string"))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``path`` with a gzip member for every record; returns the index of all members.

    The index stays beside the archives, as Parquet in ``index``, so their records can be read at any later time.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = pa.fs.FileSystem.from_uri(folder)
        target.create_dir(base)
        names = [part.split()[0] for part in INDEX.split(", ")]
        for batch in batches:
            for path in batch["path"].to_pylist():
                source, at = pa.fs.FileSystem.from_uri(path)
                name, offset, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with source.open_input_stream(at, compression=None) as file, target.open_output_stream(f"{base}/{name}", compression=None) as out:
                    for fields, data in records(inflated(file)):
                        member = gzip_member(data)
                        out.write(member)
                        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                        rows.append((f"{folder}/{name}", offset, len(member), fields.get("warc-record-id"), fields["warc-type"], digest))
                        offset += len(member)
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([(n, pa.int64() if n in ("offset", "length") else pa.string()) for n in names]))

    dealt_by_archive(archives).mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return archives.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index lists, each read and inflated by itself.

    Fails when a response's payload has another size or digest than its headers say.
    """
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload binary"

    def page_of(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_path, file = None, None
        for batch in batches:
            rows = []
            for row in batch.select(["path", "offset", "length"]).to_pylist():
                if row["path"] != open_path:
                    store, at = pa.fs.FileSystem.from_uri(row["path"])
                    open_path, file = row["path"], store.open_input_file(at)
                file.seek(row["offset"])
                data = zlib.decompress(file.read(row["length"]), 31)
                head, _, block = data[:-4].partition(END)
                fields, (http, _, payload) = header_fields(head), block.partition(END)
                size, digest = int(header_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                if fields["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                    raise ValueError(f"damaged payload in {row['path']} at {row['offset']}")
                rows.append(
                    {
                        "page_id": page_of(fields.get("warc-record-id")),
                        "payload_bytes": size,
                        "payload_digest": digest,
                        "record_type": fields["warc-type"],
                        "refers_to": page_of(fields.get("warc-refers-to")),
                        "payload": payload if fields["warc-type"] == "response" else None,
                    }
                )
            kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    return dealt_by_archive(index).sortWithinPartitions("path", "offset").mapInArrow(read, schema)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write every page to a web archive, normalise the archives and read all records back.

    A NULL ``html`` is an empty payload.  Pages that repeat another's payload become revisit records
    that name it in ``refers_to``.  Rows that repeat the original's ``page_id`` are responses too, as are
    all copies of a payload that no page with an id holds.  The archives and their index stay in a folder of their own
    under ``spark.checkpoint.dir``.
    """
    folder = fresh_dir(pages.sparkSession, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    written = write_archives(with_originals(pages, least_bytes), f"{folder}/streams")
    return read_records(normalise_archives(written, f"{folder}/records"))
