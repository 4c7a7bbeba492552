"""Web archives (WARC) with an index that is written first and read in coalesced ranges.

Every page becomes one gzip member of an archive. Pages with equal payloads keep one
response record; the others become revisit records that name it. While the archives are
written, each record's file, offset, length, URL and digest go to an index. Readers
select records in the index, sort them by place and fetch neighbours with one range read.

Archives live in a folder that all executors reach. A task writes files with names of its
own, and only the index of the attempt that Spark commits names them, so retried tasks
leave unused files but never wrong records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 64 << 20
_INDEX = "archive string, offset long, length long, url string, payload_digest string, record_type string, page_id long"
_RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """Header values take one line."""
    return " ".join(value.split())


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One WARC record: a response, or a revisit of page ``original`` with the same payload.

    Its block starts with the HTTP header, which tells the payload's length; only a
    response goes on with the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if original is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_line(url)}")
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if original is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"Refers-To-Page-ID: {original}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields and payload of one record; a payload that its digest contradicts is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or _digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
    return {"page_id": number["Page-ID"], "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
            "payload": payload if fields["WARC-Type"] == "response" else None}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one record per page to archives in ``folder``; returns the index.

    Among equal payloads of at least ``least_bytes`` bytes, the page with the smallest id is
    the response. Null payloads are empty. Pages without an id revisit one that has an id;
    if none has, each is a response, and so is each of several rows with that smallest id.
    Write the index to a table before reading it: computing it again writes new archives.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("_id"), F.col(url_col).alias("_url"),
                        payload.alias("_payload"), F.sha1(payload).alias("_digest"))
    shared = rows.where(F.octet_length("_payload") >= least_bytes).groupBy("_digest") \
        .agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, name, at, index = None, "", 0, []

        def close() -> pd.DataFrame:
            out.close()
            return pd.DataFrame(index, columns=[c.split()[0] for c in _INDEX.split(", ")]).astype({"page_id": "Int64"})

        for batch in batches:
            for page_id, url, data, sha1, first in batch.itertuples(index=False):
                page_id, first = (None if pd.isna(x) else int(x) for x in (page_id, first))
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                original = None if first is None or first == page_id else first
                record = gzip.compress(make_record(page_id, url, bytes(data), digest, original), 5, mtime=0)
                if out is None:
                    name, at, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record)
                index.append((name, at, len(record), url, digest, "revisit" if original is not None else "response",
                              page_id))
                at += len(record)
                if at >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return rows.join(shared, "_digest", "left").select("_id", "_url", "_payload", "_digest", "_first") \
        .mapInPandas(write, _INDEX)


def read_records(index: DataFrame, folder: str, with_payload: bool = True, most_gap: int = 64 << 10,
                 most_bytes: int = 8 << 20) -> DataFrame:
    """The records that rows of ``index`` select, read back from the archives.

    Records of one archive that lie at most ``most_gap`` bytes apart are fetched together,
    up to ``most_bytes`` at once.
    """
    schema = _RECORDS + ", payload binary" * with_payload
    columns = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        for batch in batches:
            # The batch is sorted by archive and offset.
            apart = batch["offset"] - (batch["offset"] + batch["length"]).shift(fill_value=0)
            breaks = (batch["archive"] != batch["archive"].shift()) | (apart > most_gap)
            for _, near in batch.groupby(breaks.cumsum(), sort=False):
                chunk = (near["offset"] - near["offset"].iloc[0]) // most_bytes
                for _, span in near.groupby(chunk, sort=False):
                    start = int(span["offset"].iloc[0])
                    size = int(span["offset"].iloc[-1] + span["length"].iloc[-1]) - start
                    with store.open_input_file(f"{root}/{span['archive'].iloc[0]}") as file:
                        data = file.read_at(size, start)
                    found = [parse_record(zlib.decompress(data[a:a + n], 31))
                             for a, n in zip(span["offset"] - start, span["length"])]
                    yield pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    placed = index.select("archive", "offset", "length").repartition("archive") \
        .sortWithinPartitions("archive", "offset")
    return placed.mapInPandas(read, schema)
