"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC records, one gzip member each, into files on shared storage. Pages
whose payload an earlier page has already become revisit records. The index sorts captures by
reversed host and path, packs them into compressed blocks, and ends each index file with a
sparse directory of its blocks. A lookup binary-searches the first keys of the index files,
then the directory, then one block, and reads exactly the record's bytes.

Files carry random names and only those that a finished task reports enter the index, so a
task that runs twice leaves an unused file and no wrong entry.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerweave.sources.tables import read_table, run_dir, stored

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_LINES = 1_000
ID_MASK = (1 << 64) - 1
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top down, then port, path and query.

    Scheme, letter case of the host, fragment and a leading ``www.`` make no difference. A URL
    without a readable host keeps its text, a null URL has an empty key.
    """
    try:
        parts = urlsplit(url or "")
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        host = ""
    if not host:
        return url or ""
    rest = parts.path or "/"
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest + (f"?{parts.query}" if parts.query else "")


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id & ID_MASK)}>"


def _page_id(record_id: str) -> int:
    n = uuid.UUID(record_id[10:-1]).int
    return n - (1 << 64) if n >> 63 else n


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the record of a page; a revisit if it ``refers_to`` another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = HTTP if refers_to is not None else HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(payload),  # an extension field: a revisit has no payload to measure
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=5, mtime=0)


def read_record(member: bytes) -> tuple[int, int, str, str, int | None, bytes | None]:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, payload`` of a record.

    Size and digest of a response are taken from its payload, those of a revisit from its fields.
    """
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page_id = _page_id(fields["WARC-Record-ID"])
    if fields["WARC-Type"] == "revisit":
        return (page_id, int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:], "revisit",
                _page_id(fields["WARC-Refers-To"]), None)
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response", None, payload


@lru_cache(maxsize=64)
def _open(path: str):
    system, at = fs.FileSystem.from_uri(path)
    return system.open_input_file(at)


def _create(folder: str, name: str) -> tuple[str, object]:
    path = f"{folder}/{name}"
    system, at = fs.FileSystem.from_uri(path)
    system.create_dir(at.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(at, compression=None)  # members are compressed one by one


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write the records of ``pages`` below ``folder``; return ``url_key, page_id, file, offset, length``.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload. Of equal payloads of at least
    ``least_bytes`` bytes the smallest page id is the response and the others revisit it. Rows
    with a null page id are left out.
    """
    keyed = pages.filter(F.col("page_id").isNotNull()).select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= least_bytes
    repeated = (
        keyed.filter(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter("last > first").select("digest", "first")
    )
    rows = keyed.join(repeated, "digest", "left").select(
        "page_id", "url", "html", F.when(large & (F.col("first") < F.col("page_id")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = out = None
        for batch in batches:
            if out is None:
                path, out = _create(folder, f"{uuid.uuid4().hex}.warc.gz")
            done = []
            for page_id, url, page, refers in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                record = warc_record(int(page_id), url, page.encode("utf-8", "surrogatepass"), None if pd.isna(refers) else int(refers), date)
                done.append((url_key(url), page_id, path, out.tell(), len(record)))
                out.write(record)
            yield pd.DataFrame(done, columns=["url_key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    return stored(rows.mapInPandas(write, "url_key string, page_id long, file string, offset long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the capture index below ``folder``; return one row ``first_key, first_id, file`` per index file."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = out = None
        directory, lines = [], []

        def end_block() -> None:
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            directory.append([*lines[0][:2], out.tell(), len(block)])
            out.write(block)
            lines.clear()

        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path, out = _create(folder, f"{uuid.uuid4().hex}.index")
                lines.append(list(row))
                if len(lines) == BLOCK_LINES:
                    end_block()
        if out is not None:
            if lines:
                end_block()
            footer = zlib.compress(json.dumps(directory).encode())
            out.write(footer + len(footer).to_bytes(8, "big"))
            out.close()
            yield pd.DataFrame([(*directory[0][:2], path)], columns=["first_key", "first_id", "file"])

    ordered = captures.select("url_key", "page_id", "file", "offset", "length").repartitionByRange(
        parts, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInPandas(write, "first_key string, first_id long, file string"), "index_files")


@lru_cache(maxsize=16)
def _directory(path: str) -> list[list]:
    file = _open(path)
    size = file.size()
    length = int.from_bytes(file.read_at(8, size - 8), "big")
    return json.loads(zlib.decompress(file.read_at(length, size - 8 - length)))


@lru_cache(maxsize=16)
def _block(path: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(_open(path).read_at(length, offset)).split(b"\n")]


def find_capture(files: list[tuple[str, int, str]], key: str, page_id: int) -> tuple[str, int, int] | None:
    """``file, offset, length`` of a capture, or None. ``files``: the index files in order of first key."""
    at = bisect_right(files, (key, page_id, "\U0010ffff")) - 1
    if at < 0:
        return None
    path = files[at][2]
    directory = _directory(path)
    _, _, offset, length = directory[max(0, bisect_right(directory, [key, page_id, float("inf")]) - 1)]
    lines = _block(path, offset, length)
    place = bisect_left(lines, [key, page_id])
    return tuple(lines[place][2:]) if place < len(lines) and lines[place][:2] == [key, page_id] else None


def read_captures(wanted: DataFrame, index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of ``wanted`` (``url, page_id``) through the index; unknown captures give no row."""
    files = sorted(map(tuple, index.collect()))  # one entry per index file

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            order = sorted(zip(map(url_key, rows["url"]), rows["page_id"].astype(int)))  # neighbours share a block
            places = sorted(p for p in (find_capture(files, *capture) for capture in order) if p)
            found = [read_record(_open(path).read_at(length, offset)) for path, offset, length in places]
            if not with_payload:
                found = [(*record[:-1], None) for record in found]
            frame = pd.DataFrame(found, columns=re.findall(r"(\w+) (?:long|string|binary)", _RECORD))
            yield frame.astype({"refers_to": "Int64"})

    return wanted.filter(F.col("page_id").isNotNull()).select("url", "page_id").mapInPandas(read, _RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read all records back through the capture index."""
    pages = read_table(spark, tables_dir, "pages")
    folder = run_dir(spark, "web_archive")
    index = write_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    return read_captures(pages, index, with_payload=False).drop("payload")
