"""Web archives: writing pages as WARC records and reading them back.

An archive is a file of gzip members, one per record. Payloads that repeat are stored once: the others become
revisit records that name the response holding the payload. The reader streams: it decompresses piece by piece,
takes each record's block by its content length, and checks the digest while reading.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhour.llm.store import saved

# Equal payloads shorter than this are stored every time: a revisit record would hardly be smaller.
SMALLEST_REVISIT = 1000
# Read from an archive at once, and payload handed on at once.
READ_BYTES, BATCH_BYTES = 1 << 16, 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """``pages`` with ``refers_to``: for a payload that another record stores, that record's ``page_id``, else null.

    Of equal payloads the largest ``page_id`` stores it. Payloads are compared by SHA-1; null counts as empty. A page
    without an id always stores its own. Rows that share an id are told apart by their payloads.
    """
    hashed = saved(
        pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), F.octet_length("html").alias("bytes"))
        .where(F.col("bytes") >= smallest)
        .drop("bytes"),
        "payload-hashes",
    )
    repeated = saved(
        hashed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-payloads",
    )
    revisits = saved(hashed.join(repeated, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    pages = pages.drop("refers_to")
    same = (pages["page_id"] == revisits["page_id"]) & (F.sha1(F.coalesce(pages["html"], F.lit(""))) == revisits["digest"])
    return pages.join(revisits, same, "left").drop(revisits["page_id"], revisits["digest"])


def record(page_id: str | None, url: str | None, html: str | None, refers_to: str | None) -> bytes:
    """One page as a gzip member holding a response record, or a revisit record if ``refers_to`` is given."""
    payload = (html or "").encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Truncated": "length"}
    block = http + payload if refers_to is None else http
    fields["WARC-Block-Digest"] = "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str) -> DataFrame:
    """Writes ``page_id, url, html, refers_to`` as one archive per task under ``path``; returns ``archive, records``.

    ``path`` is a folder that all executors reach, as a plain path or a URI that Arrow's file systems open. A task
    that runs twice writes a file of its own each time; only the files in the returned table count.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        name, count = f"pages-{context.partitionId():06d}-{context.taskAttemptId()}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                    out.write(record(*(None if pd.isna(v) else v for v in row)))
                    count += 1
        yield pd.DataFrame({"archive": [name], "records": [count]})

    # Ids go as text: beside a null, pandas would make them floating-point numbers.
    ids = [F.col(name).cast("string").alias(name) for name in ("page_id", "refers_to")]
    listed = pages.select(ids[0], "url", "html", ids[1]).mapInPandas(write, "archive string, records long")
    return saved(listed, "archives")


def members(source: BinaryIO) -> Iterator[bytes]:
    """The contents of a file's gzip members, one after the other; a member cut short raises an error."""
    unpacker, held, rest = zlib.decompressobj(31), [], b""
    while data := rest or source.read(READ_BYTES):
        held.append(unpacker.decompress(data))
        rest = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(held)
            unpacker, held = zlib.decompressobj(31), []
    if held:
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's named fields and its block, whose length and digest must be as the fields say."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest[: int(fields["Content-Length"])]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    if not version.startswith("WARC/") or rest[len(block) :] != b"\r\n\r\n" or digest != fields["WARC-Block-Digest"]:
        raise ValueError(f"damaged record {fields.get('WARC-Record-ID')}")
    return fields, block


def read_archives(archives: DataFrame, path: str) -> DataFrame:
    """All records of the listed archives, one row each.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) describe the full payload also for revisits, whose ``html``
    is null. A response whose payload doesn't match its digest stops the job, and so does an archive that breaks off or
    doesn't hold as many ``records`` as listed.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, records in zip(batch["archive"], batch["records"]):
                rows, size, count = [], 0, 0
                with store.open_input_stream(f"{folder}/{name}", compression=None) as source:
                    for fields, block in map(parse, members(source)):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        kind = fields["WARC-Type"]
                        if kind == "response" and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
                            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                        html = payload.decode("utf-8") if kind == "response" else None
                        refers_to = number(fields.get("WARC-Refers-To"))
                        rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, refers_to, length, digest.hex(), html))
                        size += len(payload)
                        count += 1
                        if size >= BATCH_BYTES:
                            yield _frame(rows)
                            rows, size = [], 0
                if count != records:
                    raise ValueError(f"{name} holds {count} records, not {records}")
                yield _frame(rows)

    tasks = max(1, archives.count())
    return archives.select("archive", "records").repartition(tasks, "archive").mapInPandas(read, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[field.split()[0] for field in RECORD.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
