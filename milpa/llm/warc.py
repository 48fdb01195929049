"""Web archives (WARC) written from pages and read back, a chunk at a time.

A record is a row for each chunk of its payload: ``record``, ``number`` and ``data``. Pages are cut into such rows as
they are read from their table, and only chunks are shuffled, sorted and written. The reader passes the rows on as they
come, with a running digest, and never holds a whole page. A payload that was seen before is not stored again; its record
refers to the first one.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milpa.llm.storage import read_corpus
from milpa.session import run_folder
from milpa.sources.sinks import stored

CHUNK_BYTES = 1 << 20
# Rows that the reader hands on together hold about as much.
BATCH_BYTES = 16 << 20
COMPRESSION = 4
CAPTURED = "2024-01-01T00:00:00Z"

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = pa.schema([
    ("archive", pa.string()), ("record", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("number", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("last", pa.bool_())])
CHUNKS = ("archive string, record string, url string, record_type string, refers_to string, number bigint, "
          "data binary, payload_bytes bigint, payload_digest string, last boolean")


def page_records(pages: DataFrame) -> DataFrame:
    """The chunk table of ``pages(page_id, url, html)``, with what the records' heads need.

    Of pages with equal payloads (in UTF-8; null is empty), the one with the smallest ``page_id`` is the
    response; where rows repeat that id, one of them is. The others are revisits without data. The chunks of
    a record follow one another in one partition; a chunk may come several times, once from each task that read it.
    """
    payload = F.coalesce("html", F.lit(""))
    known = stored(pages.select("page_id", "url", F.monotonically_increasing_id().alias("row"),
                                F.sha1(payload.cast("binary")).alias("digest"),
                                F.octet_length(payload).cast("long").alias("payload_bytes")), "warc")
    first = stored(known.groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull(), "page_id", "row")).alias("first")), "warc")

    def name(page_id, row):
        return F.concat_ws(":", F.lit("urn:page"), F.coalesce(page_id.cast("string"), F.lit("")), row)

    heads = known.join(first, "digest").select(
        "digest", "url", "payload_bytes", name(F.col("page_id"), F.col("row")).alias("record"),
        F.when(F.col("row") != F.col("first.row"), name(F.col("first.page_id"), F.col("first.row"))).alias("refers_to"))
    numbers = F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.lit(0), F.octet_length("payload") - 1) / CHUNK_BYTES))
    chunks = (pages.select(payload.cast("binary").alias("payload")).select(F.sha1("payload").alias("digest"), "payload")
              .select("digest", "payload", F.explode(numbers).alias("number"))
              .select("digest", "number", F.substring("payload", (F.col("number") * CHUNK_BYTES + 1).cast("int"),
                                                      F.lit(CHUNK_BYTES)).alias("data"))
              .mapInArrow(_unseen, "digest string, number bigint, data binary"))
    # A record has to lie in one partition whole, whichever way Spark joins the two.
    responses = chunks.repartition("digest").join(heads.where("refers_to IS NULL").hint("shuffle_hash"), "digest")
    revisits = heads.where("refers_to IS NOT NULL").select(
        "*", F.lit(0).cast("long").alias("number"), F.lit(None).cast("binary").alias("data"))
    return responses.sortWithinPartitions("record", "number").unionByName(revisits)


def _unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks without those that the same task has passed on before, so that few copies are shuffled."""
    seen = set()
    for batch in batches:
        new = []
        for key in zip(batch["digest"].to_pylist(), batch["number"].to_pylist()):
            new.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(new, pa.bool_()))


def _head(row: dict) -> bytes:
    """The WARC and HTTP headers of a record."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    again = row["refers_to"] is not None
    fields = {
        "WARC-Type": REVISIT if again else RESPONSE, "WARC-Record-ID": f"<{row['record']}>", "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(row["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if again else row["payload_bytes"])}
    if again:
        fields |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": SAME_PAYLOAD}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def _write(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        if row is None:
            return
        files, path = FileSystem.from_uri(folder)
        # A name of its own for each attempt: a repeated task never writes into another's file.
        archive = f"pages-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{path}/{archive}", compression=None) as out:
            while row is not None:
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=COMPRESSION, mtime=0) as member:
                    member.write(_head(row))
                    record, number = row["record"], 0
                    while row is not None and row["record"] == record:
                        if row["number"] == number:
                            member.write(row["data"] or b"")
                            number += 1
                        row = next(rows, None)
                    member.write(b"\r\n\r\n")
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{archive}"]})

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as compressed WARC files into ``folder``; returns their paths.

    The table of paths, ``archive``, lists finished files only. Each task writes one file, straight from the
    partitions in which equal payloads met. Other columns of ``pages`` are ignored.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    return stored(page_records(pages).mapInArrow(_write(folder), "archive string"), "warc")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the empty one."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {k.lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines)}


def archive_chunks(archive: str) -> Iterator[dict]:
    """The rows of an archive: each chunk of a payload with the bytes and the digest up to its end."""
    files, path = FileSystem.from_uri(archive)
    with files.open_input_stream(path, compression=None, buffer_size=1 << 16) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while version := stream.readline():
            if not version.strip():
                continue
            head = _fields(stream)
            start = stream.tell()
            stream.readline()
            told = int(_fields(stream)["content-length"])
            left = int(head["content-length"]) - (stream.tell() - start)
            row = {"archive": archive, "record": head["warc-record-id"].strip("<>"), "url": head["warc-target-uri"],
                   "record_type": head["warc-type"], "refers_to": head.get("warc-refers-to", "").strip("<>") or None}
            if row["record_type"] == REVISIT:
                yield row | {"number": 0, "data": None, "payload_bytes": told, "last": True,
                             "payload_digest": head["warc-payload-digest"].removeprefix("sha1:")}
                continue
            digest, size, number = sha1(), 0, 0
            while left or not number:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"{archive} ends within record {row['record']}")
                digest.update(data)
                left, size = left - len(data), size + len(data)
                yield row | {"number": number, "data": data, "payload_bytes": size, "last": not left,
                             "payload_digest": b32encode(digest.digest()).decode()}
                number += 1


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in (x for batch in batches for archive in batch.column(0).to_pylist() for x in archive_chunks(archive)):
        held.append(row)
        size += 500 + len(row["data"] or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=CHUNK_SCHEMA)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=CHUNK_SCHEMA)


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunk table of WARC files listed in ``archives(archive)``, each file read by one task.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) cover the payload up to the end of the chunk,
    so the row marked ``last`` has those of the whole. A revisit has one row without data, and the figures of
    the payload it refers to.
    """
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(_read, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages into archives, reads these back, and returns what they say of each page."""
    archives = write_archives(read_corpus(spark, root, "pages"), f"{run_folder(spark, 'warc')}/archives")

    def page(record: str):
        return F.element_at(F.split(record, ":"), 3).try_cast("long")

    return read_archives(archives).where("last").select(
        page("record").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
