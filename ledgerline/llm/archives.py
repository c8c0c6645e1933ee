"""Web archives in independent Zstandard frames that can be read from any record.

Records follow WARC 1.1. A task groups its records into frames of about a
megabyte, writes them to one file and ends it with a seek table: a skippable frame
that lists the size of every frame, so ordinary decompressors read the file as one
stream. An index maps each record to its frame and its place inside it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import text_slices
from ledgerline.llm.hot_keys import join_groups
from ledgerline.session import new_work_dir, work_root

FRAME_BYTES = 1 << 20
#: Magic numbers and layout of the seekable Zstandard format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = "<II", "<IBI"

INDEX = "id long, path string, frame long, frame_bytes long, at long, record_bytes long"
RECORD = ("id long, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "url string, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the headers of its response, whose length is that of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            *([f"WARC-Target-URI: {target}"] if url else []), f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            *([] if refers_to is None else [
                f"WARC-Refers-To: <urn:page:{refers_to}>",
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]),
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of a decompressed frame, as the columns of ``RECORD``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        body = data[end + 4:end + 4 + int(head["Content-Length"])]
        http, _, payload = body.partition(b"\r\n\r\n")
        page, other = (re.fullmatch(r"<urn:page:(-?\d+)>", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        yield {"id": page and int(page[1]), "record_type": head["WARC-Type"], "refers_to": other and int(other[1]),
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "url": head.get("WARC-Target-URI"),
               "payload": payload if other is None else None}
        at = end + 4 + len(body) + 4


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   smallest: int = 0, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` into archives under ``folder`` and return their index.

    ``folder`` is a path or URI that all executors reach. Of records with equal
    payloads of at least ``smallest`` bytes, the one with the largest id holds the
    payload and the others refer to it.

    * A null payload counts as empty, a null URL is left out, other columns are ignored.
    * Rows that repeat an id are records of their own. A row without an id always holds its payload.
    * The text of a payload is stored in UTF-8. An empty table writes no archive.
    * A task that is run again writes a new file; the index names the one that counts.
    """
    work_root(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha1(F.encode("text", "UTF-8")))
    ids = rows.where("id is not null").select("id", "digest", F.octet_length("text").alias("size"))
    revisits = (join_groups(ids.where(F.col("size") >= smallest), ["digest", "size"], ["id"],
                            [F.max("id").alias("refers_to"), F.min("id").alias("least")], "least < refers_to")
                .where("id <> refers_to").select("id", "digest", "refers_to").distinct())
    index = pa.schema([("id", pa.int64()), ("path", pa.string()), ("frame", pa.int64()), ("frame_bytes", pa.int64()),
                       ("at", pa.int64()), ("record_bytes", pa.int64())])

    def write(batches):
        store = path = out = None
        sizes, waiting, entries, held, start = [], [], [], 0, 0
        packer = zstandard.ZstdCompressor(level=6)

        def flush():
            nonlocal waiting, entries, held, start
            frame = packer.compress(b"".join(waiting))
            out.write(frame)
            sizes.append((len(frame), held))
            done = [(page, path, start, len(frame), at, size) for page, at, size in entries]
            waiting, entries, held, start = [], [], 0, start + len(frame)
            return pa.RecordBatch.from_pylist([dict(zip(index.names, x)) for x in done], index)

        for part in text_slices(batches, "text"):
            if out is None:
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root, recursive=True)
                path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
                out = store.open_output_stream(f"{root.rstrip('/')}/{path.rpartition('/')[2]}", compression=None)
            for row in part.to_pylist():
                record = _record(row["id"], row["url"], row["text"].encode("utf-8", "surrogatepass"), row["refers_to"], date)
                entries.append((row["id"], held, len(record)))
                waiting.append(record)
                held += len(record)
                if held >= frame_bytes:
                    yield flush()
        if out is not None:
            if waiting:
                yield flush()
            table = b"".join(struct.pack(_ENTRY, *s) for s in sizes) + struct.pack(_FOOTER, len(sizes), 0, SEEKABLE)
            out.write(struct.pack(_ENTRY, SKIPPABLE, len(table)) + table)
            out.close()

    return rows.join(revisits, ["id", "digest"], "left").select("id", "url", "text", "refers_to").mapInArrow(write, INDEX).checkpoint()


def _open(path: str):
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def frames(path: str) -> list[tuple[int, int]]:
    """Start and size of every frame of an archive, from the seek table at its end."""
    with _open(path) as file:
        file.seek(file.size() - struct.calcsize(_FOOTER))
        count, _, magic = struct.unpack(_FOOTER, file.read(struct.calcsize(_FOOTER)))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        file.seek(file.size() - struct.calcsize(_FOOTER) - count * struct.calcsize(_ENTRY))
        sizes = [packed for packed, _ in struct.iter_unpack(_ENTRY, file.read(count * struct.calcsize(_ENTRY)))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def read_frame(path: str, start: int, size: int) -> bytes:
    with _open(path) as file:
        file.seek(start)
        return zstandard.ZstdDecompressor().decompress(file.read(size))


def read_record(entry) -> dict:
    """The record that a row of the index points to; reads its frame only."""
    data = read_frame(entry["path"], entry["frame"], entry["frame_bytes"])
    return next(parse_records(data[entry["at"]:entry["at"] + entry["record_bytes"]]))


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``path``; frames are dealt out to tasks one by one."""
    def seek(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                starts, sizes = zip(*frames(path))
                yield pa.RecordBatch.from_pydict({"path": [path] * len(starts), "frame": starts, "frame_bytes": sizes})

    schema = pa.schema([("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = list(parse_records(read_frame(row["path"], row["frame"], row["frame_bytes"])))
                yield pa.RecordBatch.from_pylist(found, schema)

    places = paths.select("path").distinct().mapInArrow(seek, "path string, frame long, frame_bytes long")
    return places.repartition("path", "frame").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all crawled pages and report every record as it is read back."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    index = write_archives(pages, new_work_dir(spark, "archives"))
    return read_archives(index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
