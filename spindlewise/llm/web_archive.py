"""Web pages as WARC archives, and an index of their captures in global order.

Archives are written and read by Spark as gzipped text whose lines end at record borders, so
they can lie in any store that Spark reaches.  A payload may hold such a border itself: the
length in a record's header decides where it really ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.llm.url_filter import url_host
from spindlewise.session import run_dir, shared_dir
from spindlewise.sources.tables import read_table

LEAST_BYTES = 100             # smaller payloads are stored each time
RUN_CAPTURES = 100_000        # captures that one task merges
CAPTURED_AT = "2025-03-01T00:00:00Z"
RECORD_END = "\r\n\r\n"
BORDER = RECORD_END + "WARC/1."
PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = ("page_id string, refers_to string, record_type string, url string, captured_at string, "
            "payload_digest string, payload_bytes long, archive string")


def header_lines(**fields: Column) -> Column:
    """Header lines `Name: value` for the fields that are not NULL; `_` in a name stands for `-`."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name.replace('_', '-')}: "), value.cast("string"), F.lit("\r\n")),
                                 F.lit("")) for name, value in fields.items()))


def page_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, captured_at: str) -> DataFrame:
    """One WARC record for each page, without its final line ends."""
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    captures = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    first = captures.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest") \
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisit = F.col("first_id") < F.col("page_id")
    urn = lambda page: F.concat(F.lit(f"<{PAGE_URN}"), page.cast("string"), F.lit(">"))
    # line ends and other control characters cannot stand in a header
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), header_lines(
        Content_Type=F.lit("text/html; charset=utf-8"), Content_Length=F.octet_length("payload")), F.lit("\r\n"))
    stored = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    head = F.concat(F.lit("WARC/1.1\r\n"), header_lines(
        WARC_Type=F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        WARC_Record_ID=F.coalesce(urn(F.col("page_id")), F.lit(f"<{PAGE_URN}>")),
        WARC_Target_URI=url, WARC_Date=F.lit(captured_at),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")),
        WARC_Profile=F.when(revisit, F.lit(SAME_PAYLOAD)), WARC_Refers_To=F.when(revisit, urn(F.col("first_id"))),
        Content_Type=F.lit("application/http;msgtype=response"),
        Content_Length=F.octet_length(answer) + F.octet_length(stored)), F.lit("\r\n"))
    return captures.join(first, "digest", "left").select(
        F.concat(head.cast("binary"), answer.cast("binary"), stored).cast("string").alias("record"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", captured_at: str = CAPTURED_AT) -> None:
    """Write a WARC record for each page below `folder`, which must not exist yet.

    Of pages with equal payloads of LEAST_BYTES bytes or more, the one with the smallest id is
    stored; the others are revisit records that refer to it.  A NULL payload is an empty one.
    A page without an id is stored in full, and so is every row that repeats the smallest id.
    A NULL URL leaves its header out.  Other columns of `pages` are not read.
    """
    page_records(pages, id_col, url_col, html_col, captured_at) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Archive, header and block of each record, from the pieces between borders."""
    border, archive, parts, size, header, start, need = BORDER.encode(), None, [], 0, {}, 0, 0
    for batch in batches:
        for name, piece in zip(batch.column("archive").to_pylist(), batch.column("piece").to_pylist()):
            if name != archive:
                archive, parts = name, []
            if parts:  # the border lay within the block
                parts.append(border + piece)
            else:
                start = piece.index(RECORD_END.encode()) + len(RECORD_END)
                lines = piece[:start].decode().split("\r\n")[1:]
                header = dict(re.split(r":\s*", line, maxsplit=1) for line in lines if line)
                need, size, parts = start + int(header["Content-Length"]), 0, [piece]
            size += len(parts[-1])
            if size >= need:
                yield archive, header, b"".join(parts)[start:need]
                parts = []


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each record; length and digest are those of the payload that was read, and of a
    revisit those that its headers state."""
    rows = []
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                        for name, kind in map(str.split, CAPTURES.split(", "))])
    for archive, header, block in records(batches):
        answer, payload = block.split(RECORD_END.encode(), 1)
        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
        if header["WARC-Type"] == "revisit":
            digest = header["WARC-Payload-Digest"].partition(":")[2]
            size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", answer)[1])
        page, first = (header.get(name, "<>")[1:-1].removeprefix(PAGE_URN) or None
                       for name in ("WARC-Record-ID", "WARC-Refers-To"))
        rows.append((page, first, header["WARC-Type"], header.get("WARC-Target-URI"), header["WARC-Date"],
                     digest, size, archive))
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in a folder: page, type, URL, time, payload digest and length."""
    lines = spark.read.option("lineSep", BORDER).text(folder)
    return lines.select(F.col("value").cast("binary").alias("piece"), F.col("_metadata.file_path").alias("archive")) \
        .mapInArrow(describe, CAPTURES)


def url_key(url: Column) -> Column:
    """A URL's sort key: its host from the top-level domain down, then the rest of it."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.", -1)), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1)), F.lit(""))


def merged(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a tree of losers.

    Each inner node keeps the run that lost there, so after a run gives its head away only the
    nodes on its own path are played again.
    """
    runs, count = [iter(run) for run in runs], len(runs)
    # an exhausted run loses against all others
    heads: list[tuple] = [next(((0, row) for row in run), (1,)) for run in runs]
    losers: list[int | None] = [None] * count

    def play(run: int) -> int | None:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other is None:  # the first to arrive waits for its opponent
                losers[node] = run
                return None
            if heads[other] < heads[run]:
                losers[node], run = run, other
            node //= 2
        return run

    winner = None
    for run in range(count):
        winner = play(run)
    while count and heads[winner][0] == 0:
        yield heads[winner][1]
        heads[winner] = next(((0, row) for row in runs[winner]), (1,))
        winner = play(winner)


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of one range in order, merged from the sorted runs that they came in."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    keys = zip(*(table[name].to_pylist() for name in ("run", "url_key", "captured_at")),
               ((page is not None, page or "") for page in table["page_key"].to_pylist()), range(len(table)))
    runs = [[key[1:] for key in own] for _, own in groupby(sorted(keys), key=lambda key: key[0])]
    order = pa.array([key[-1] for key in merged(runs)], pa.int64())
    yield from table.drop_columns(["run", "page_key"]).take(order).combine_chunks().to_batches()


def capture_index(captures: DataFrame, run_captures: int = RUN_CAPTURES) -> DataFrame:
    """All captures in order of URL key, time and page, from the first partition to the last.

    The captures of each archive are a run.  Every task gets one range of keys, about
    `run_captures` captures, and merges the runs' parts in it.  A URL with more captures than
    that is split by time and page.
    """
    shared_dir(captures.sparkSession)
    # numbers sort by length, then by digits
    page = F.concat(F.lpad(F.length("page_id").cast("string"), 3, "0"), F.col("page_id"))
    keyed = captures.withColumns({"url_key": url_key(F.col("url")), "page_key": page,
                                  "run": F.col("archive")}).checkpoint()
    ranges = 1 + keyed.count() // run_captures
    dealt = keyed.repartitionByRange(ranges, "url_key", "captured_at", "page_key")
    kept = dealt.drop("run", "page_key").schema
    return dealt.mapInArrow(merge_runs, kept)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each page's capture."""
    folder = run_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    write_archives(pages, folder)
    page = lambda name: F.col(name).cast(pages.schema["page_id"].dataType).alias(name)
    return capture_index(read_archives(spark, folder)).select(
        page("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"), "url_key", "captured_at")
