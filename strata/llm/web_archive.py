"""Deterministic sharded WARC writer and reader.

Pages are dealt to shards by ranges of page_id that hold equally many pages and
depend on the table alone, sorted, and written as gzip members into files that roll at a compressed size.
Headers and digests are made anew.  A task writes under a temporary name and
renames finished files; the manifest, written last, is what readers go by, so a
task that failed or ran twice leaves nothing that is read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows, store_ordered

# Compressed bytes after which a file is closed, and pages of a shard.
FILE_BYTES = 256_000_000
SHARD_PAGES = 5_000
# Payloads from this size on are stored once.
REVISIT_BYTES = 100
MAX_TASKS = 10_000
RECORD_ID = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has no payload of its own but names its size and digest."""
    block = HTTP % len(payload) + (b"" if refers_to is not None else payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{_sha256(payload)}",
        "WARC-Block-Digest": f"sha256:{_sha256(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed WARC stream."""
    while stream.readline().strip():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _shard_starts(pages: DataFrame, shard_pages: int) -> np.ndarray:
    """The smallest page_id of every shard but the first: one number for ``shard_pages`` pages.

    Ranks are exact, so the same table gives the same shards however it is stored.
    """
    ids = pages.select("page_id").filter(F.col("page_id").isNotNull())
    ranked = number_rows(store_ordered(ids, ["page_id"], "page_ids"), "rank")
    starts = ranked.filter((F.col("rank") % shard_pages == 0) & (F.col("rank") > 0)).select("page_id").distinct()
    return np.sort(starts.toPandas()["page_id"].to_numpy(np.int64))


def _shard(starts: np.ndarray) -> Column:
    """The shard of a page_id; pages without one belong to the first."""

    @F.pandas_udf("int")
    def place(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id.to_numpy(np.int64), side="right"))

    return place(F.coalesce(F.col("page_id").cast("bigint"), F.lit(-(2**63)).cast("bigint")))


def write_archives(pages: DataFrame, root: str, *, date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES, shard_pages: int = SHARD_PAGES) -> DataFrame:
    """Write every page as a record below ``root`` and return the manifest (file, records, bytes, sha256).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``root`` is a new folder that all executors reach.  The payload is the html in
    UTF-8 (null: empty).  Of equal payloads of at least 100 bytes, that with the
    smallest page_id is a response and the others revisit it; rows that repeat a
    page_id with its payload are all responses.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    digests = digests.filter(F.col("size") >= REVISIT_BYTES)
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = digests.join(firsts, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    # Pages and what is known of them meet by sorting, so the html is moved once.
    none = lambda kind: F.lit(None).cast(kind)
    rows = pages.select("page_id", "url", "html", none("string").alias("digest"), none("bigint").alias("refers_to")).union(
        revisits.select("page_id", none("string"), none("string"), "digest", "refers_to")
    )
    starts = _shard_starts(pages, shard_pages)
    tasks = min(len(starts) + 1, MAX_TASKS)
    rows = rows.withColumn("shard", _shard(starts))
    # Neighbouring shards share a task only where there are more shards than tasks.
    task = F.floor(F.col("shard").cast("bigint") * tasks / (len(starts) + 1)).cast("int")
    rows = rows.repartitionById(tasks, task).sortWithinPartitions("shard", "page_id", F.col("digest").isNull(), "url", "html")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        files, folder = FileSystem.from_uri(root)
        files.create_dir(folder, recursive=True)
        done: list[tuple] = []
        shard = out = None
        names = known = None

        def close() -> None:
            out.close()
            files.move(names[0], names[1])
            done.append((names[1].rsplit("/", 1)[1], count, size, total.hexdigest()))

        for batch in batches:
            for row in batch.itertuples(index=False):
                page = None if pd.isna(row.page_id) else int(row.page_id)
                if row.digest is not None:
                    known = (known if known and known[0] == page else (page, {}))
                    known[1][row.digest] = int(row.refers_to)
                    continue
                if out is not None and (row.shard != shard or size >= file_bytes):
                    close()
                    out = None
                if out is None:
                    roll = roll + 1 if row.shard == shard else 0
                    shard, count, size, total = row.shard, 0, 0, hashlib.sha256()
                    final = f"{folder}/{shard:06d}-{roll:04d}.warc.gz"
                    names = (f"{final}.{uuid.uuid4().hex}.tmp", final)
                    out = files.open_output_stream(names[0], compression=None)
                data = (row.html or "").encode("utf-8", "replace")
                first = known[1].get(_sha256(data)) if known and known[0] == page else None
                member = gzip.compress(record(page, row.url, data, first, date), 6, mtime=0)
                out.write(member)
                total.update(member)
                count, size = count + 1, size + len(member)
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])

    manifest = rows.mapInPandas(write, "file string, records bigint, bytes bigint, sha256 string")
    manifest.write.parquet(f"{root}/manifest")
    return pages.sparkSession.read.parquet(f"{root}/manifest")


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the archives that the manifest below ``root`` names.

    Returns page_id, url, payload (null for revisits), payload_bytes and
    payload_digest (of the full payload), record_type and refers_to.
    """
    manifest = spark.read.parquet(f"{root}/manifest")
    number = re.compile(rf"<{RECORD_ID}(-?\d*)>")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        files, folder = FileSystem.from_uri(root)
        named = lambda text: int(found[1]) if (found := number.match(text or "")) and found[1] else None
        for batch in batches:
            for file in batch["file"]:
                rows = []
                with files.open_input_stream(f"{folder}/{file}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        own = headers["WARC-Type"] == "response"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if own and _sha256(payload) != digest:
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {file}")
                        size = len(payload) if own else int(http.rpartition(b": ")[2])
                        rows.append((named(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), payload if own else None, size, digest, headers["WARC-Type"], named(headers.get("WARC-Refers-To"))))
                        if len(rows) == 500:
                            yield _frame(rows)
                            rows = []
                yield _frame(rows)

    schema = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    # A task per file: their rows are few, but each stands for much data.
    tasks = min(max(manifest.count(), 1), MAX_TASKS)
    return manifest.select("file").repartition(tasks, "file").mapInPandas(read, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
