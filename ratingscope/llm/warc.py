"""Web pages as WARC archives: writing them, and reading them by byte range.

Writing keeps one response record per distinct payload and lets the others revisit it.
Records are plain rows of text, which Spark's text writer ends with the format's blank
line, so files appear through Spark's own commit.

Reading takes versions 1.0 and 1.1 of the format, also in ``.gz`` files that compress each
record by itself, as public crawls are published. Files are split into byte ranges. A task
can't know whether ``WARC/1.1`` (or a gzip mark) in its range begins a record or stands in a
page's text, so it emits every candidate with the offset at which the next record would begin. Records form a chain from the start of their file:
pointer jumping doubles the stretch that each candidate knows to be chained, and keeps the
candidates that the chain from offset 0 reaches.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.storage import open_store, read_documents, store
from ratingscope.session import new_run_dir

END = "\r\n\r\n"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
SMALLEST_SHARED = 100
RANGE_BYTES = 8 << 20
HEAD_BYTES = 1 << 16
READ_BYTES = 1 << 20
RECORD = "file string, at long, next long, record_type string, page_id long, refers_to long, record_id string, url string, payload_at long, payload_end long, payload_bytes long, payload_digest string"


def _revisits(pages: DataFrame, smallest_shared: int) -> DataFrame:
    """``(page_id, refers_to)`` for pages whose payload a page with a smaller id has."""
    digests = pages.select("page_id", "payload_digest").where(F.col("payload_bytes") >= smallest_shared)
    digests = store(digests.where("page_id IS NOT NULL"), "payload-digests")
    shared = digests.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = store(shared.where("last > refers_to").drop("last"), "shared-payloads")
    return store(digests.join(shared, "payload_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, smallest_shared: int = SMALLEST_SHARED, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages (page_id, url, html)`` to files in ``folder``.

    Of equal payloads of at least ``smallest_shared`` bytes, the page with the smallest id
    is the response and the others revisit it. A null html is an empty payload, a null url
    an empty address, and rows without an id are always responses. Control characters and
    blanks in addresses are percent-encoded. Other columns are ignored. ``captured`` is the
    date of the crawl.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("payload_bytes"),
        F.sha2(html, 256).alias("payload_digest"),
    )
    rows = rows.join(_revisits(rows, smallest_shared), "page_id", "left")
    revisit = F.col("refers_to").isNotNull()
    block_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit(END)
    )
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "payload_digest",
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            "refers_to", F.lit(">"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block_head) + F.when(revisit, 0).otherwise(F.col("payload_bytes")),
        F.lit(END),
    )
    record = F.concat(head, block_head, F.when(revisit, "").otherwise(F.col("html")))
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page_number(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def _head_reader(source: pa.NativeFile, begin: int, data: bytes):
    """A function that gives the bytes from ``at`` up to a blank line, or to ``limit`` if none comes before.

    It looks in ``data``, which was read at ``begin``, and reads on where that ends too early.
    """

    def read_head(at: int, limit: int) -> bytes:
        head, size = bytearray(data[at - begin : min(limit - begin, at - begin + HEAD_BYTES)]) if at >= begin else bytearray(), HEAD_BYTES
        searched = 0
        while (end := head.find(END.encode(), searched)) < 0 and at + len(head) < limit:
            searched = max(0, len(head) - len(END) + 1)
            piece = source.read_at(min(size, limit - at - len(head)), at + len(head))
            if not piece:
                break
            head += piece
            size = min(size * 2, READ_BYTES)
        return bytes(head if end < 0 else head[: end + len(END)])

    return read_head


def parse_record(file: str, at: int, size: int, read_head) -> dict | None:
    """What the record at ``at`` of a file of ``size`` bytes says, or None if no record's head stands there."""
    head, end, _ = read_head(at, size).partition(END.encode())
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not MAGIC.match(head + b"\r\n") or not end or not length.isascii() or not length.isdigit() or "warc-type" not in fields:
        return None
    block_at = at + len(head) + len(end)
    block_end, payload_at, declared = block_at + int(length), block_at, length
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_head, http_end, _ = read_head(block_at, min(block_end, size)).partition(END.encode())
        payload_at += len(http_head) + len(http_end)
        declared = _fields(http_head).get("content-length", "") if http_end else ""
    return {
        "file": file, "at": at, "next": block_end + len(END), "record_type": fields["warc-type"],
        "page_id": _page_number(fields.get("warc-record-id")), "refers_to": _page_number(fields.get("warc-refers-to")),
        "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri"),
        "payload_at": payload_at, "payload_end": block_end,
        "payload_bytes": int(declared) if declared.isascii() and declared.isdigit() else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
    }


def inflate(source: pa.NativeFile, at: int) -> Iterator[tuple[bytes, int]]:
    """Pieces of the gzip member at ``at``, each with the offset in the file up to which it was read.

    The last offset is the member's end. Raises ``zlib.error`` if no whole member stands there.
    """
    member, size = zlib.decompressobj(31), HEAD_BYTES
    while not member.eof:
        data = member.unconsumed_tail
        if not data:
            data = source.read_at(size, at)
            at, size = at + len(data), min(size * 2, READ_BYTES)
        piece = member.decompress(data, READ_BYTES)
        if not data and not piece and not member.eof:
            raise zlib.error("the member is cut off")
        yield piece, at - len(member.unused_data)


def parse_compressed(file: str, at: int, source: pa.NativeFile) -> dict | None:
    """As ``parse_record``, for a record that fills the gzip member at ``at``; its payload's place counts inflated bytes."""
    start, size, end, record = bytearray(), 0, at, None
    try:
        for piece, end in inflate(source, at):
            size += len(piece)
            if record is None:
                start += piece
                if not MAGIC.match(start) and len(start) >= 10:
                    return None
                if start.count(END.encode()) > 1:  # both heads are there
                    record = parse_record(file, 0, len(start), lambda begin, limit: bytes(start[begin:limit]))
                    if record is None:
                        return None
    except zlib.error:
        return None
    record = record or parse_record(file, 0, len(start), lambda begin, limit: bytes(start[begin:limit]))
    return {**record, "at": at, "next": end} if record and record["next"] == size else None


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


RECORD_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (field.split() for field in RECORD.split(", "))])


def _candidates(range_bytes: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, begin in (row.values() for batch in batches for row in batch.to_pylist()):
            files, path = open_store(file)
            with files.open_input_file(path) as source:
                end = min(begin + range_bytes, source.size())
                data = source.read_at(min(end + HEAD_BYTES, source.size()) - begin, begin)
                compressed = file.endswith(".gz")
                places = [begin + found.start() for found in (GZIP_MAGIC if compressed else MAGIC).finditer(data) if begin + found.start() < end]
                read_head = _head_reader(source, begin, data)
                found = [parse_compressed(file, at, source) if compressed else parse_record(file, at, source.size(), read_head) for at in places]
            yield _batch([record for record in found if record], RECORD_ARROW)

    return each


def _reachable(candidates: DataFrame) -> DataFrame:
    """``(file, at)`` of the candidates on the chain from their file's start.

    In each round the records known to be reached add those as far ahead again, and every
    jump is doubled; a file of n records takes log2(n) rounds.
    """
    reached = candidates.where("at = 0").select("file", "at")
    jumps = candidates.select("file", "at", F.col("next").alias("to"))
    known = 0
    while True:
        ahead = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        ahead = ahead.join(candidates.select("file", "at"), ["file", "at"], "left_semi")
        reached = store(reached.union(ahead).distinct(), "reached-records")
        before, known = known, reached.count()
        if known == before:
            return reached
        onward = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = store(jumps.join(onward, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "record-jumps")


def read_index(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives in ``folder``, with its place and what its head says.

    ``page_id`` and ``refers_to`` are null for records that ``write_archives`` didn't write;
    ``record_id`` and ``url`` tell those. In ``.gz`` files every record must be a gzip member of
    its own, and ``payload_at`` and ``payload_end`` count the member's inflated bytes. Fails if
    the records of a file don't follow one another to its end.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("begin"))
    spread = ranges.repartition(spark.sparkContext.defaultParallelism * 4, "path", "begin")
    candidates = store(spread.mapInArrow(_candidates(range_bytes), RECORD), "record-candidates")
    records = store(candidates.join(_reachable(candidates), ["file", "at"], "left_semi").select(*candidates.columns), "records")
    ends = records.groupBy("file").agg(F.max("next").alias("end"))
    broken = files.join(ends, F.col("path") == F.col("file"), "left").where(F.coalesce("end", F.lit(0)) != F.col("length")).first()
    if broken:
        raise ValueError(f"{broken['path']}: records end at byte {broken['end'] or 0} of {broken['length']}")
    return records


def _payload(source: pa.NativeFile, row: dict) -> Iterator[bytes]:
    at, end = row["payload_at"], row["payload_end"]
    if row["file"].endswith(".gz"):
        begin = 0
        for piece, _ in inflate(source, row["at"]):
            yield piece[max(0, at - begin) : max(0, end - begin)]
            begin += len(piece)
        return
    while at < end and (piece := source.read_at(min(end - at, READ_BYTES), at)):
        yield piece
        at += len(piece)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([*RECORD_ARROW, pa.field("read_digest", pa.string())])
    opened: tuple[str, pa.NativeFile | None] = ("", None)
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            row["read_digest"] = None
            if row["record_type"] == "revisit":
                continue
            if opened[0] != row["file"]:
                files, path = open_store(row["file"])
                opened = row["file"], files.open_input_file(path)
            digest, size = hashlib.sha256(), 0
            for piece in _payload(opened[1], row):
                digest.update(piece)
                size += len(piece)
            row["read_digest"], row["payload_bytes"] = digest.hexdigest(), size
        yield _batch(rows, schema)


def with_payload_digests(records: DataFrame) -> DataFrame:
    """``records`` with ``read_digest``, the SHA-256 of the payload as read; null for revisits."""
    return records.sortWithinPartitions("file", "at").mapInArrow(_digests, f"{RECORD}, read_digest string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and read the archives back: what each page's record holds."""
    folder = new_run_dir(pages.sparkSession, "warc")
    write_archives(pages, folder)
    return with_payload_digests(read_index(pages.sparkSession, folder)).select(
        "page_id", "payload_bytes", F.coalesce("read_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to"
    )


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives of the whole ``pages`` table, read back."""
    return archive_pages(read_documents(spark, data_dir, "pages"))
