"""Store pages as WARC archives, read them back, and merge their indexes into ordered capture histories."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha1
from io import BytesIO
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import join_groups

RECORD_END = "\r\n\r\n"
HEADER_BYTES = 500  # about what a record takes beside its payload
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
CAPTURE = [field.split()[0] for field in FIELDS.split(", ")]


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in bare upper-case base32, 12 characters from each 15 hex digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def sort_key(url: Column) -> Column:
    """The url with its host labels reversed and lower-cased, so that a site's pages sort together."""
    host = F.lower(F.regexp_extract(url, r"\A[^:]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"\A[^:]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def archive_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, captured_at: Column, least_bytes: int) -> DataFrame:
    """One WARC record per page as text, without its closing blank lines.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    largest id becomes a response and the others revisit it: they keep the HTTP
    headers, which tell the payload's length, but not the payload.
    """
    rows = pages.select(pages[id_col].alias("page_id"), F.regexp_replace(F.coalesce(pages[url_col], F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).alias("html"), captured_at.alias("date"))
    rows = rows.withColumn("content", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    firsts = rows.filter(F.col("bytes") >= least_bytes).groupBy("content").agg(F.max("page_id").alias("first_id"))
    rows = join_groups(rows, firsts, "content", "left")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(RECORD_END))
    block = F.when(revisits, http).otherwise(F.concat(http, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisits, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", record_id(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        line("WARC-Target-URI", F.col("url")), line("X-Sort-Key", sort_key(F.col("url"))), line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        F.when(revisits, F.concat(line("WARC-Refers-To", record_id(F.col("first_id").cast("string"))),
                                  line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "))
    return rows.select(head.alias("head"), block.alias("block")).select(
        F.concat("head", F.octet_length("block"), F.lit(RECORD_END), "block").alias("value"))


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, found by the lengths that the headers tell; one record at a time is in memory."""
    while archive.readline():
        headers = {}
        while line := archive.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(": ")
            headers[name] = value
        size = int(headers["Content-Length"])
        block = archive.read(size)
        if len(block) != size:
            raise ValueError(f"{headers['WARC-Record-ID']}: the archive ends after {len(block)} bytes of {size}")
        yield headers, block
        archive.read(len(RECORD_END))


def index_run(archive: BinaryIO, bounds: list[tuple]) -> pd.DataFrame:
    """Index of one archive file in order of url key, time and page, each row with the range of ``bounds`` it falls in."""
    number = lambda name: int(found[1]) if (found := re.search(r":(-?\d+)>", name)) else None
    rows = []
    for headers, block in read_records(archive):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and (len(payload), b32encode(sha1(payload).digest()).decode()) != (size, digest):
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not fit its length and digest")
        rows.append((headers["X-Sort-Key"], headers["WARC-Date"], number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                     number(headers.get("WARC-Refers-To", ""))))
    rows.sort(key=in_order)
    run = pd.DataFrame(rows, columns=CAPTURE).astype({"page_id": "Int64", "refers_to": "Int64"})
    return run.assign(range=[bisect_right(bounds, in_order(row)) for row in rows], place=range(len(rows)))


def in_order(row: tuple) -> tuple:
    return row[0], row[1], -1 if row[2] is None else row[2]


def merge_runs(runs: list[Iterator[tuple]], key: Callable[[tuple], tuple] = in_order) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each row taken costs one match per level.

    Inner nodes hold the run that lost there. The next row of the winning run
    plays against the losers on its way up. Runs that ended lose to all others,
    and equal keys go by the number of the run.
    """
    done = object()
    heads = [next(run, done) for run in runs]
    rank = lambda run: (heads[run] is done, () if heads[run] is done else key(heads[run]), run)
    size = len(runs)
    losers = [0] * size

    def winner(node: int) -> int:
        if node >= size:
            return node - size
        left, right = winner(2 * node), winner(2 * node + 1)
        first, losers[node] = (left, right) if rank(left) < rank(right) else (right, left)
        return first

    best = winner(1) if size > 1 else 0
    while runs and heads[best] is not done:
        yield heads[best]
        heads[best] = next(runs[best], done)
        node = (best + size) // 2
        while node:
            if rank(losers[node]) < rank(best):
                best, losers[node] = losers[node], best
            node //= 2


def merge_range(captures: pd.DataFrame) -> pd.DataFrame:
    runs = [run.sort_values("place")[CAPTURE].astype(object).where(lambda x: x.notna(), None).itertuples(index=False, name=None)
            for _, run in captures.groupby("run", sort=True)]
    merged = pd.DataFrame(list(merge_runs(runs)), columns=CAPTURE).astype({"page_id": "Int64", "refers_to": "Int64"})
    return merged.assign(range=captures["range"].iloc[0], place=range(len(merged)))


def range_bounds(pages: DataFrame, id_col: str, url_col: str, captured_at: Column, captures_per_range: int) -> list[tuple]:
    """Keys that cut all captures into ranges of about equal size.

    They come from a fixed number of pages per range, picked by hash. Other
    bounds would give the same history, only dealt out otherwise.
    """
    spark = pages.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pages.count() // captures_per_range)
    keys = pages.select(sort_key(F.coalesce(pages[url_col], F.lit(""))).alias("url_key"), captured_at.alias("date"), pages[id_col].alias("id"))
    sample = sorted(in_order(row) for row in keys.orderBy(F.xxhash64("url_key", "id"), "id").limit(20 * ranges).collect())
    return [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  captured_at: Column | None = None, least_bytes: int = 0, bytes_per_file: int = 256 << 20,
                  captures_per_range: int = 200_000) -> DataFrame:
    """Write a WARC record per page below ``path``, a new folder, and return the capture history read back from there.

    Spark's text writer makes gzipped archives on any file system that it
    reaches, with the blank lines between records as its line separator. Each
    file is then indexed as a sorted run, and all runs are merged range by range.
    A file takes as many records as make ``bytes_per_file`` at the mean length of
    all pages, and is unpacked record by record.

    Returns ``url_key, captured_at, page_id, payload_bytes, payload_digest,
    record_type, refers_to, range, place``; ``range`` and ``place`` give the order
    of all captures by url key, time and page. Pages without a time of capture
    take ``captured_at``, by default the start of 2026. Null urls and payloads
    count as empty. Rows that repeat an id and its payload are responses alike.
    """
    captured_at = F.lit("2026-01-01T00:00:00Z") if captured_at is None else captured_at
    bounds = range_bounds(pages, id_col, url_col, captured_at, captures_per_range)
    mean_bytes = pages.agg(F.avg(F.octet_length(F.coalesce(pages[html_col], F.lit(""))))).first()[0] or 0
    (archive_records(pages, id_col, url_col, html_col, captured_at, least_bytes).write
     .option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", max(1, int(bytes_per_file / (mean_bytes + HEADER_BYTES)))).text(path))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                yield index_run(gzip.open(BytesIO(content)), bounds).assign(run=name)

    files = pages.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    captures = files.mapInPandas(runs, f"{FIELDS}, range int, place int, run string")
    return captures.groupBy("range").applyInPandas(merge_range, f"{FIELDS}, range int, place int")
