"""Write web pages to WARC archives and read archives in parallel splits.

Each record is a gzip member of its own. A reader task gets a byte range: it
looks for the gzip magic number, takes a place for a member only if its data
starts with a WARC header, and reads every record that starts inside the
range, also where it ends beyond. So each record has one reader, and a large
archive is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shared import stored
from tickerlake.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/"
CHUNK = 1 << 16
#: Bytes after which a writer starts another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of an archive that one reader task takes.
SPLIT_BYTES = 16 << 20
#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
ID_PREFIX = "urn:page:"


# --- writing -----------------------------------------------------------------

def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                 refers_to: int | None = None, date: str = DATE) -> bytes:
    """One gzip member with a response, or with a revisit of another record."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{ID_PREFIX}{'' if page_id is None else page_id}>"),
              ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    fields.append(("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per page and return the archives: ``path`` and ``size``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, that with
    the largest id is stored and the others are revisits of it. A null html is
    an empty payload, a null url is left out. ``folder`` is a URI that all
    executors can reach. Archive names carry the attempt that wrote them, and
    only those of attempts that succeeded are returned.
    """
    payloads = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                            F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumns({
                                "digest": F.sha1("html"), "size": F.octet_length("html")})
    repeated = (payloads.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
                .agg(F.max("id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    records = payloads.join(repeated, ["digest", "size"], "left").select(
        "id", "url", "html", "digest",
        F.when(F.col("id") != F.col("stored_id"), F.col("stored_id")).alias("refers_to"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        out, written = None, []
        for frame in frames:
            refers = frame["refers_to"].astype("Int64")
            for page_id, url, html, digest, other in zip(frame["id"].astype("Int64"), frame["url"], frame["html"],
                                                         frame["digest"], refers):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        written[-1][1] = out.tell()
                        out.close()
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(written):03d}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    written.append([posixpath.join(folder, name), 0])
                out.write(build_record(None if page_id is pd.NA else int(page_id), url, html.encode(), digest,
                                       None if other is pd.NA else int(other)))
        if out is not None:
            written[-1][1] = out.tell()
            out.close()
        yield pd.DataFrame(written, columns=["path", "size"]).astype({"size": "int64"})

    return stored(spark, records.mapInPandas(write, "path string, size long"), "archives")


# --- reading -----------------------------------------------------------------

def members(file, start: int, end: int, size: int) -> Iterator[bytes]:
    """Decoded gzip members with WARC records that start in [start, end).

    A member that breaks off at the end of the file is left out.
    """
    stop = min(end, size)
    data = file.read_at(min(stop + len(MAGIC) - 1, size) - start, start)
    at = 0
    while (at := data.find(MAGIC, at)) >= 0 and start + at < stop:
        unpacker, parts, fed = zlib.decompressobj(31), [], at
        while not unpacker.eof:
            chunk = data[fed:fed + CHUNK] or file.read_at(max(0, min(CHUNK, size - start - fed)), start + fed)
            if not chunk:
                break
            fed += len(chunk)
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error:
                break
            if parts[0] and not parts[0].startswith(VERSION[:len(parts[0])]):
                break
        if unpacker.eof and (record := b"".join(parts)).startswith(VERSION):
            yield record
            at = fed - len(unpacker.unused_data)
        else:
            at += 1


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def parse_record(record: bytes) -> dict:
    """Fields of a record; those of the full payload also for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    body = rest[:int(fields.get("content-length", len(rest)))]
    payload, http = body, {}
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = body.partition(b"\r\n\r\n")
        http = _fields(head)
    kind = fields.get("warc-type")
    if kind == "revisit":
        named = fields.get("warc-payload-digest", "").rpartition(":")[2]
        digest, length = base64.b32decode(named).hex(), int(http.get("content-length", 0))
    else:
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest, "payload_bytes": length, "payload": payload}


RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long")


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, with_payload: bool = False) -> DataFrame:
    """Every WARC record of the archives, given as ``path`` and ``size``.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_digest`` (SHA-1 in hex), ``payload_bytes`` and, if asked for,
    ``payload`` (empty for revisits).
    """
    columns = [x.split()[0] for x in RECORD_SCHEMA.split(", ")] + ["payload"] * with_payload

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, size, start in zip(frame["path"], frame["size"], frame["start"]):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for record in members(file, start, start + split_bytes, size):
                        rows.append(parse_record(record))
                        held += len(record) * with_payload + 500
                        if held > split_bytes:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    splits = archives.where("size > 0").withColumn(
        "start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))))
    return (splits.repartition(max(1, splits.count()))
            .mapInPandas(read, RECORD_SCHEMA + ", payload binary" * with_payload))


def archive_pages(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Write the pages to archives, read the archives back, one row per page.

    Columns: the id, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the id of the page a revisit refers to). Rows that repeat
    an id are all written and read; a null id comes back as null.
    """
    archives = write_archives(spark, pages, scratch_path(spark, "warc"), id_col, url_col, html_col)

    def page(urn: str):
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast("long")

    return read_archives(archives, split_bytes).select(
        page("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
