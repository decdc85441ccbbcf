"""Write web pages to WARC archives and find them again by address.

Archives hold one gzip member per record, so a record can be read on its own.
Pages with equal content are stored once: one of them is a ``response``, the
others are ``revisit`` records that refer to it.

The capture index has two levels.  Addresses become keys with the host
reversed (``com,example,www)/path``), so pages of a site and its subdomains
lie together.  Keys are sorted over all archives and cut into shards; a shard
is a file of compressed blocks with a sparse directory, the first key of every
block.  A lookup finds the shards of a key, then its blocks, by binary search,
and only then reads: first the blocks, then byte ranges of the archives.

Odd input: NULL content is an empty page; a NULL address has an empty key;
repeated rows each get a record, one of them the response and the others
revisits of it; of equal pages the largest id leads and NULL ids lose to any
other; an empty table gives no archives and an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import islice

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbuspark.llm.common import stored
from nimbuspark.session import checkpoint_root, join_path

#: Equal pages of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
#: Captures in one compressed block of the index.
BLOCK_CAPTURES = 3000
#: Captures that a lookup hands on at a time.
FOUND_ROWS = 10_000
#: Neighbouring records are read together up to this many bytes.
READ_BYTES = 8_000_000

CAPTURE = "url_key string, page_id long, file string, offset long, length long"
SHARD = "first_key string, last_key string, file string, directory long, size long"
RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
          " refers_to long, payload binary")


def url_key(url: Column) -> Column:
    """Address with the host reversed; text without ``://`` is all path."""
    parts = r"(?s)^.*?://([^/?#]*)(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    path = F.when(url.contains("://"), F.regexp_extract(url, parts, 2)).otherwise(url)
    return F.coalesce(F.concat(host, F.lit(")"), path), F.lit(""))


# --- records --------------------------------------------------------------------

def record(page: pd.Series, date: str) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n".encode()
    block = http + (page.payload or b"")
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if page.revisits else 'response'}", f"WARC-Record-ID: <urn:page:{page.page_id}>",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda c: f'%{ord(c[0]):02X}', page.url or '')}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page.digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if page.revisits:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{page.refers_to}>"]
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_number(uri: str | None) -> int | None:
    number = re.search(r"-?\d+", uri or "")
    return int(number[0]) if number else None


def parse_record(member: bytes) -> tuple:
    """The values of :data:`RECORD`; checks a stored payload against its digest."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return (page_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, size, digest,
            page_number(fields.get("WARC-Refers-To")), payload if kind == "response" else None)


# --- writing --------------------------------------------------------------------

def records_of(pages: DataFrame, page_id: str, url: str, html: str) -> DataFrame:
    """One row per record to write; only responses carry the page.

    Which page leads is settled on ids and digests, so pages cross the network
    once, and copies of one page do not meet in one task.
    """
    text = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[page_id].cast("long").alias("page_id"), pages[url].alias("url"), F.sha1(text).alias("digest"),
                        F.octet_length(text).cast("long").alias("payload_bytes"), text.cast("binary").alias("payload"))
    # Plain columns, not a struct, so that the joins keep the partitioning of the pages.
    key = ["digest", "id", "address"]
    rows = rows.withColumns({"id": F.coalesce("page_id", F.lit(-2 ** 63)), "address": F.coalesce("url", F.lit(""))})
    small = rows.groupBy(key).agg(F.first("page_id").alias("page_id"), F.first("url").alias("url"),
                                              F.first("payload_bytes").alias("payload_bytes"), F.count(F.lit(1)).alias("times"))
    small = stored(small, "digests")
    shared = F.col("payload_bytes") >= MIN_REVISIT_BYTES
    leaders = small.where(shared).groupBy("digest").agg(F.max(F.struct("id", "address")).alias("leader"))
    known = small.join(leaders, "digest", "left")
    leads = F.col("leader").isNull() | (F.struct("id", "address") == F.col("leader"))
    first = rows.drop("page_id", "url", "payload_bytes").dropDuplicates(key)
    responses = first.join(known.where(leads).select(*key, "page_id", "url", "payload_bytes", "times", shared.alias("shared")),
                           key)
    columns = ["page_id", "url", "digest", "payload_bytes"]
    # Small repeated rows stay responses.
    again = responses.where(~F.col("shared")).select(*columns, "payload", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
    responses = responses.where("shared").select(*columns, "payload").union(again.drop("copy")) if MIN_REVISIT_BYTES else responses.select(*columns, "payload")
    copies = F.col("times") - F.when(leads, 1).otherwise(0)
    revisits = known.where(shared & (copies > 0)).select(
        *columns, F.when(F.col("leader.id") > -2 ** 63, F.col("leader.id")).alias("refers_to"), F.explode(F.sequence(F.lit(1), copies)))
    return responses.select(*columns, "payload", F.lit(None).cast("long").alias("refers_to"), F.lit(False).alias("revisits")).union(
        revisits.select(*columns, F.lit(None).cast("binary"), "refers_to", F.lit(True)))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages and return their captures (:data:`CAPTURE`).

    Each task writes an archive of its own attempt, so a task that runs again
    never touches a file that another attempt wrote.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset = None, 0
        for batch in batches:
            captures = []
            for page in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples():
                if out is None:
                    task = TaskContext.get()
                    file = join_path(folder, f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz")
                    out = open_output(file)
                member = record(page, date)
                out.write(member)
                captures.append((page.url_key, page.page_id, file, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(captures, columns=["url_key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    keyed = records_of(pages, page_id, url, html).withColumn("url_key", url_key(F.col("url")))
    return stored(keyed.mapInPandas(write, CAPTURE), "captures")


def open_output(path: str):
    files, local = FileSystem.from_uri(path)
    files.create_dir(local.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(local, compression=None)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort all captures by key into shards and return the shards (:data:`SHARD`).

    A shard file holds its compressed blocks, followed by their directory.
    """
    columns = ["url_key", "page_id", "file", "offset", "length"]

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset, directory, lines = None, 0, [], []

        def close_block():
            nonlocal offset, lines
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            directory.append((lines[0][0], offset, len(block)))
            out.write(block)
            offset += len(block)
            lines = []

        last = None
        for batch in batches:
            for capture in zip(batch["url_key"], batch["file"], batch["offset"].tolist(), batch["length"].tolist()):
                if out is None:
                    task = TaskContext.get()
                    file = join_path(folder, f"index-{task.partitionId():05d}-{task.taskAttemptId()}.blocks")
                    out = open_output(file)
                lines.append(capture)
                last = capture[0]
                if len(lines) == BLOCK_CAPTURES:
                    close_block()
        if out is not None:
            if lines:
                close_block()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed)
            out.close()
            yield pd.DataFrame([(directory[0][0], last, file, offset, len(packed))], columns=["first_key", "last_key", "file", "directory", "size"])

    ordered = captures.repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ordered.mapInPandas(write, SHARD), "shards")


# --- finding --------------------------------------------------------------------

@lru_cache(maxsize=4)
def open_input(path: str):
    files, local = FileSystem.from_uri(path)
    return files.open_input_file(local)


def read_range(path: str, offset: int, length: int) -> bytes:
    source = open_input(path)
    source.seek(offset)
    return source.read(length)


def captures_in_shard(keys: list[str], shard: dict) -> Iterator[tuple]:
    """Locations of the captures of sorted keys, read block by block."""
    directory = json.loads(zlib.decompress(read_range(shard["file"], shard["directory"], shard["size"])))
    firsts = [entry[0] for entry in directory]
    at, block, block_keys = None, [], []
    for key in keys:
        # The key may begin at the end of the block before the first one that starts with it.
        for i in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
            if i != at:
                block = [json.loads(line) for line in zlib.decompress(read_range(shard["file"], *directory[i][1:])).decode().split("\n")]
                at, block_keys = i, [capture[0] for capture in block]
            yield from (capture[1:] for capture in block[bisect_left(block_keys, key):bisect_right(block_keys, key)])


def find_pages(urls: DataFrame, shards: DataFrame, url: str = "url", with_payload: bool = True) -> DataFrame:
    """All records (:data:`RECORD`) at the given addresses.

    The list of shards has one row per task that wrote the index, which bounds
    what every task gets to know.  Keys go to the shards that may hold them,
    and the byte ranges found there are read in order of their archives.
    """
    known = [row.asDict() for row in shards.orderBy("first_key", "last_key").collect()]
    firsts, lasts = [s["first_key"] for s in known], [s["last_key"] for s in known]

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(i, key) for key in batch["url_key"] for i in range(bisect_left(lasts, key), bisect_right(firsts, key))],
                               columns=["shard", "url_key"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, keys in batch.groupby("shard")["url_key"]:
                found = captures_in_shard(keys.tolist(), known[shard])
                while rows := list(islice(found, FOUND_ROWS)):
                    yield pd.DataFrame(rows, columns=["file", "offset", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in RECORD.split(", ")]
        for batch in batches:
            for ranges in neighbours(batch):
                file, start = ranges[0][:2]
                data = read_range(file, start, ranges[-1][1] + ranges[-1][2] - start)
                rows = pd.DataFrame([parse_record(data[o - start:o - start + n]) for _, o, n in ranges], columns=names)
                if not with_payload:
                    rows["payload"] = None
                yield rows.astype({"page_id": "Int64", "refers_to": "Int64"})

    keys = urls.select(url_key(urls[url]).alias("url_key")).distinct()
    located = keys.mapInPandas(to_shards, "shard int, url_key string").repartition("shard").sortWithinPartitions("shard", "url_key")
    located = located.mapInPandas(search, "file string, offset long, length long")
    stretch = F.floor(F.col("offset") / READ_BYTES)
    return located.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)


def neighbours(batch: pd.DataFrame) -> Iterator[list[tuple]]:
    """Runs of records that lie side by side in one archive."""
    run: list[tuple] = []
    for file, offset, length in zip(batch["file"], batch["offset"].tolist(), batch["length"].tolist()):
        if run and (file != run[0][0] or offset != run[-1][1] + run[-1][2] or offset + length - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append((file, offset, length))
    if run:
        yield run


def archived(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` with their index to a new folder, look up each page's
    address and return the records without their payload."""
    folder = folder or join_path(checkpoint_root(pages.sparkSession), f"archives-{uuid.uuid4().hex}")
    shards = write_index(write_archives(pages, folder), folder)
    return find_pages(pages, shards, with_payload=False).drop("payload")
