"""WARC archives with a two-level capture index.

Every page becomes a gzip member of its own in files that Spark's text writer commits, so
any storage that Spark can write holds them. Equal payloads of some size are stored once;
the others are revisit records. The index sorts captures by reversed host, path and page id
into compressed blocks. A sparse directory of first keys is searched in memory, then only the
blocks and the byte ranges of wanted captures are read.

Defined cases: a null payload is empty, a null URL has the empty key. Rows that share a page
id are separate captures. Line breaks in URLs are percent-encoded.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import table
from isobar.operators.joins import bounded_broadcast
from isobar.session import materialize, scratch_path

# An empty gzip member. It stands between records, which keeps the file a valid gzip file
# and lets Spark's text reader find where each record ends.
GAP = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 0, 0xFF, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0])
TEXT = {"lineSep": GAP.decode("latin-1"), "encoding": "ISO-8859-1"}
REVISIT_BYTES = 1000
BLOCK_CAPTURES = 1000
# Most entries of the directory, which is held in memory; with more blocks each stands for several.
DIRECTORY_ENTRIES = 1 << 16
# Neighbouring captures are read together up to this size.
READ_BYTES = 8 << 20
# Stored bytes that a task reads.
TASK_BYTES = 16 << 20
CRAWL_DATE = "1970-01-01T00:00:00Z"
FIELDS = "key string, page_id long, file string, offset long, length long"
CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def one_line(url: str) -> str:
    """A URL that fits a header line."""
    return url.replace("\r", "%0D").replace("\n", "%0A")


def url_key(url: str | None) -> str:
    """Host labels in reverse, then the rest: ``https://a.example.org/x`` is ``org,example,a)/x``."""
    url = one_line(url or "")
    found = re.match(r"(?s)[^:/?#]*://([^/?#]*)(.*)", url)
    if not found:
        return re.sub(r"\s", "+", url)
    return ",".join(reversed(re.sub(r"\s", "+", found[1].lower()).split("."))) + ")" + re.sub(r"\s", "+", found[2] or "/")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, offset: int) -> bytes:
    """A gzipped WARC record that starts ``offset`` bytes into its file."""
    head = [f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CRAWL_DATE}", f"WARC-Payload-Digest: sha1:{digest}",
            f"Payload-Length: {len(payload)}", f"Record-Offset: {offset}"]
    if url is not None:
        head.append("WARC-Target-URI: " + one_line(url))
    if refers_to is None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
        head += ["WARC-Type: response", "Content-Type: application/http; msgtype=response"]
    else:
        block = b""
        head += ["WARC-Type: revisit", f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines = "\r\n".join(["WARC/1.1", *head, f"Content-Length: {len(block)}"])
    return gzip.compress(lines.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _fields(data: bytes) -> dict[str, str]:
    """Header fields of an unpacked record."""
    return dict(line.split(": ", 1) for line in data.partition(b"\r\n\r\n")[0].decode().split("\r\n")[1:])


def _head(member: bytes) -> bytes:
    """The start of a gzipped record, up to the blank line after its header or beyond."""
    unpacker = zlib.decompressobj(31)
    data = unpacker.decompress(member, 1 << 16)
    while b"\r\n\r\n" not in data and not unpacker.eof:
        more = unpacker.decompress(unpacker.unconsumed_tail, len(data))
        if not more:
            raise ValueError("A record ends within its header.")
        data += more
    return data


def unpack(member: bytes) -> dict:
    """What a gzipped record says of its page."""
    data = zlib.decompress(member, 31)
    fields = _fields(data)
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    out = {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return out | {"payload_bytes": int(fields["Payload-Length"]), "payload_digest": digest, "refers_to": page("WARC-Refers-To")}
    block = data.partition(b"\r\n\r\n")[2][: int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one record per row of ``pages`` to new files under ``folder``."""
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), body.alias("body"))
    pages = pages.withColumn("digest", F.sha1("body"))
    large = materialize(pages.where(F.octet_length("body") >= REVISIT_BYTES).select("page_id", "digest"))
    first = materialize(large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = materialize(large.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0  # a task writes one file
        for batch in batches:
            for lo in range(0, len(batch), 256):
                out = []
                for r in batch.slice(lo, 256).to_pylist():
                    out.append(record(r["page_id"], r["url"], r["body"], r["digest"], r["refers_to"], at))
                    at += len(out[-1]) + len(GAP)
                yield pa.RecordBatch.from_pydict({"value": out})

    # Page and digest are there at most once, so this join keeps every row once, also where pages share an id.
    rows = pages.join(bounded_broadcast(revisits), ["page_id", "digest"], "left").select("page_id", "url", "body", "digest", "refers_to")
    rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.options(**TEXT, maxRecordsPerFile=0).text(folder)


class Index(NamedTuple):
    """Blocks of captures in key order (columns first, last, block), and first keys of some blocks, sorted."""

    blocks: DataFrame
    directory: list[str]


def build_index(spark: SparkSession, folder: str) -> Index:
    """Index of all records under ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # The header comes first, so most of a payload needn't be unpacked.
                fields = _fields(_head(value))
                page = int(fields["WARC-Record-ID"].removeprefix("<urn:page:").removesuffix(">"))
                out.append({"key": url_key(fields.get("WARC-Target-URI")), "page_id": page, "file": file,
                            "offset": int(fields["Record-Offset"]), "length": len(value)})
            yield pa.RecordBatch.from_pylist(out, CAPTURE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), BLOCK_CAPTURES):
                rows = [r.values() for r in batch.slice(lo, BLOCK_CAPTURES).to_pylist()]
                lines = [" ".join(map(str, (key, page, offset, length, file))) for key, page, file, offset, length in rows]
                keys = [line.split(" ", 1)[0] for line in (lines[0], lines[-1])]
                yield pa.RecordBatch.from_pydict({"first": keys[:1], "last": keys[1:], "block": [zlib.compress("\n".join(lines).encode())]})

    members = spark.read.options(**TEXT).text(folder).select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))
    captures = materialize(members.where(F.octet_length("value") > 0).mapInArrow(read, FIELDS))
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    blocks = materialize(ordered.mapInArrow(pack, "first string, last string, block binary"))
    starts = blocks.select("first").distinct()
    share = -(-blocks.count() // DIRECTORY_ENTRIES)
    if share > 1:
        starts = starts.where(F.pmod(F.xxhash64("first"), F.lit(share)) == 0)
    return Index(blocks, sorted(r["first"] for r in starts.collect()))


def find_captures(index: Index, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """All captures of the given URLs: key, page_id, and where the record lies.

    A binary search of the directory tells which blocks can hold a URL; another one finds
    it in the block. A URL with captures in many blocks is looked up in each on its own.
    """
    shared = index.blocks.sparkSession.sparkContext.broadcast(index.directory)

    @F.arrow_udf("string")
    def key_of(column: pa.Array) -> pa.Array:
        return pa.array([url_key(u) for u in column.to_pylist()], pa.string())

    @F.arrow_udf("int")
    def entry(keys: pa.Array) -> pa.Array:
        """The last directory entry that starts at or before a key."""
        return pa.array([bisect.bisect_right(shared.value, k) for k in keys.to_pylist()], pa.int32())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lines = [line.split(" ", 4) for line in zlib.decompress(row["block"]).decode().split("\n")]
                keys, out = [line[0] for line in lines], []
                for key in row["wanted"]:
                    for k, page, offset, length, file in lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]:
                        out.append({"key": k, "page_id": int(page), "file": file, "offset": int(offset), "length": int(length)})
                yield pa.RecordBatch.from_pylist(out, CAPTURE)

    keys = urls.select(key_of(F.col(url_col)).alias("key")).distinct()
    wanted = materialize(keys.withColumn("entry", entry(F.col("key"))).groupBy("entry").agg(F.collect_set("key").alias("wanted")))
    held = index.blocks.select("block", entry(F.col("first")).alias("a"), entry(F.col("last")).alias("b"))
    held = held.select("block", F.explode(F.sequence("a", "b")).alias("entry"))
    return held.join(wanted, "entry").select("block", "wanted").mapInArrow(search, FIELDS)


def read_captures(captures: DataFrame) -> DataFrame:
    """The records of ``captures``: page_id, payload_bytes, payload_digest, record_type, refers_to and payload.

    Length and digest of a revisit are those of the payload that it refers to; its own is null.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, lo = batch.to_pylist(), 0
            while lo < len(rows):
                start, hi = rows[lo], lo + 1
                if start["file"] != name:
                    name = start["file"]
                    store, path = pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", name))
                    source = store.open_input_file(path)
                end = start["offset"] + start["length"]
                # Records that follow each other are read at once.
                while hi < len(rows) and rows[hi]["file"] == name and rows[hi]["offset"] == end + len(GAP) and end - start["offset"] < READ_BYTES:
                    end += len(GAP) + rows[hi]["length"]
                    hi += 1
                data = source.read_at(end - start["offset"], start["offset"])
                yield pa.RecordBatch.from_pylist([unpack(data[r["offset"] - start["offset"] :][: r["length"]]) for r in rows[lo:hi]], RECORD)
                lo = hi

    captures = materialize(captures)
    stored = captures.agg(F.sum("length")).first()[0] or 0
    return captures.repartition(stored // TASK_BYTES + 1, "file", F.expr(f"offset div {TASK_BYTES}")).sortWithinPartitions("file", "offset").mapInArrow(
        fetch, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives, look all URLs up in their index, and read the records back."""
    pages = table(spark, root, "pages")
    folder = scratch_path(spark, "warc")
    write_archives(pages, folder)
    return read_captures(find_captures(build_index(spark, folder), pages)).drop("payload")
