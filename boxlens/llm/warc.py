"""Web pages as WARC archives with a two-level capture index.

Captures are sorted by their reversed-host URL key, so one archive holds a run of keys. Its
index is a file of compressed blocks with a line for each capture, and a sparse directory
with the first key of each block. A lookup finds the archives that may hold a key, searches
their directories for the block, reads that block and then the records' byte ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxlens.llm.files import Ranges, filesystem
from boxlens.llm.tables import groups, stored

#: Captures in one index block, and payloads too short to be replaced by a reference.
BLOCK_CAPTURES, LEAST_REVISIT_BYTES = 500, 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = (
    "archive string, first_key string, last_key string, "
    "block_keys array<string>, block_offsets array<long>, block_lengths array<long>"
)


def url_key(url: Column) -> Column:
    """The sort key of a URL: its host's labels from the last to the first, then the rest.

    ``https://Blog.example.org/a?b`` becomes ``org,example,blog)/a?b``. Scheme, port and
    fragment don't count; a null URL has an empty key.
    """
    plain = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$|\s", "")
    labels = F.reverse(F.split(F.lower(F.regexp_extract(plain, r"^[^/?:]*", 0)), r"\."))
    path = F.regexp_replace(plain, r"^[^/?:]*(:\d*)?", "")
    return F.when(plain == "", "").otherwise(F.concat(F.array_join(labels, ","), F.lit(")"), path))


def _record_id(page_id: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'capture:{page_id}:{digest}').urn}>"


def warc_record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One capture as a WARC record; a revisit holds the headers of its response only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(refers_to, digest)}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into archives in ``folder``; return the stored table of archives.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored and a null html is an
    empty payload. Of equal payloads of at least 100 bytes, the one with the smallest page_id
    is kept in full and the others refer to it. Repeated rows have a record each, and a page_id
    may have several payloads. Archive names are new in each attempt of a
    task, and only those of finished tasks are in the table.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"), url_key(F.col("url")).alias("key"), "url", payload.alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    long = stored(captures.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest"), "warc-digests")
    firsts = stored(
        long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "warc-firsts"
    )
    later = long.join(firsts, "digest").where("page_id > refers_to")
    revisits = stored(later.select("page_id", "digest", "refers_to").distinct(), "warc-revisits")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, rows = f"archive-{uuid.uuid4().hex}", (row for frame in frames for row in frame.itertuples(index=False))
        first = next(rows, None)
        if first is None:
            return
        files, path = filesystem(folder)
        files.create_dir(path, recursive=True)
        blocks, lines, at, index_at = [], [], 0, 0
        with (
            files.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive,
            files.open_output_stream(f"{path}/{name}.cdx.gz", compression=None) as index,
        ):

            def close_block() -> int:
                data = gzip.compress("\n".join(map(json.dumps, lines)).encode(), 6, mtime=0)
                index.write(data)
                blocks.append((lines[0][0], index_at, len(data)))
                lines.clear()
                return len(data)

            row = first
            while row is not None:
                body = row.html.encode("utf-8", "surrogatepass")
                refers_to = row.refers_to or None
                data = gzip.compress(warc_record(row.page_id, row.url, body, row.digest, refers_to, date), 6, mtime=0)
                archive.write(data)
                lines.append((row.key, row.page_id, at, len(data), len(body), refers_to))
                at, last = at + len(data), row.key
                if len(lines) == BLOCK_CAPTURES:
                    index_at += close_block()
                row = next(rows, None)
            if lines:
                close_block()
        keys, offsets, lengths = map(list, zip(*blocks))
        yield pd.DataFrame([(name, first.key, last, keys, offsets, lengths)], columns=[c.split()[0] for c in ARCHIVES.split(", ")])

    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("page_id", "refers_to", "url")]
    ordered = (
        captures.join(revisits, ["page_id", "digest"], "left")
        .repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
        .select("key", "html", "digest", *text)
    )
    return stored(ordered.mapInPandas(write, ARCHIVES), "warc-archives")


def look_up(archives: DataFrame, folder: str, keys: DataFrame) -> DataFrame:
    """Read every capture whose URL key is in the column ``key`` of ``keys``.

    Returns ``key``, ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload`` (null for revisits). The digest of a response is computed
    from what was read. The driver and every task hold two keys for each archive; an archive
    is one task's output, so there are as many as the write had partitions.
    """
    known = archives.select("archive", "first_key", "last_key").orderBy("first_key", "last_key").collect()
    names, firsts, lasts = ([row[k] for row in known] for k in range(3))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                (names[at], key) for key in frame["key"] for at in range(bisect_left(lasts, key), bisect_right(firsts, key))
            ]
            yield pd.DataFrame(found, columns=["archive", "key"])

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, records = Ranges(folder), Ranges(folder)
        for rows in groups(frames, "archive"):
            name, wanted = rows["archive"].iloc[0], set(rows["key"].dropna())
            directory = rows[rows["key"].isna()].iloc[0]
            blocks = list(directory["block_keys"])
            touched = {
                at for key in wanted for at in range(max(0, bisect_left(blocks, key) - 1), bisect_right(blocks, key))
            }
            for at in sorted(touched):
                block = index.read(f"{name}.cdx.gz", int(directory["block_offsets"][at]), int(directory["block_lengths"][at]))
                found = []
                for key, page_id, offset, length, size, refers_to in map(json.loads, gzip.decompress(block).split(b"\n")):
                    if key in wanted:
                        headers, payload = read_record(gzip.decompress(records.read(f"{name}.warc.gz", offset, length)))
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response":
                            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        else:
                            payload = None
                        found.append((key, page_id, size, digest, headers["WARC-Type"], refers_to, payload))
                yield pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])
        index.close()
        records.close()

    schema = (
        "key string, page_id string, payload_bytes long, payload_digest string, record_type string, "
        "refers_to string, payload binary"
    )
    wanted = keys.select("key").where("key is not null").distinct().mapInPandas(find, "archive string, key string")
    directories = archives.select("archive", "block_keys", "block_offsets", "block_lengths")
    held = wanted.unionByName(directories, allowMissingColumns=True)
    # A task for each archive: the rows are few, but the payloads read for them are not.
    held = held.repartition(max(1, len(names)), "archive").sortWithinPartitions("archive")
    ids = {name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")}
    return held.mapInPandas(read, schema).withColumns(ids)
