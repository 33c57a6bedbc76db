"""Web archives: write pages as WARC records, read them back, and index every capture in order.

A payload that occurs several times is stored once, as the response with the
largest page_id; the others are revisits that refer to it. Archives are written
and read by Spark, so they can lie in any store it reaches. Each archive gives a
run of index entries sorted by URL key and capture time. Spark deals the runs out
by key ranges, and each task merges its parts of the runs with a loser tree, so
the index is in order across all archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.storage import work_dir

_END = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_INDEX = "url_key string, captured_at string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, position int"
_FIELDS = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("position", pa.int32())])
BATCH = 5_000


def _base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: each five hexadecimal digits make four of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _lines(*lines: Column | str) -> Column:
    return F.concat(*[x for line in lines for x in (line if isinstance(line, Column) else F.lit(line), F.lit(_END))])


def write_archives(pages: DataFrame, path: str, captured_at: str, least_revisit_bytes: int = 0) -> None:
    """Write one record per page (page_id, url, html) to gzipped WARC files under path.

    Null html is an empty payload. Payloads smaller than ``least_revisit_bytes``
    are always stored as responses.
    """
    data = F.coalesce("html", F.lit("")).cast("binary")
    prints = pages.select("page_id", F.sha1(data).alias("print"), F.octet_length(data).alias("size")).where(F.col("size") >= least_revisit_bytes).drop("size").checkpoint()
    stored = prints.groupBy("print").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = prints.join(stored, "print").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).join(revisits, "page_id", "left")

    revisit = F.col("refers_to").isNotNull()
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.octet_length("html")), "")
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    header = F.concat(
        _lines("WARC/1.1", F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"), F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">"))),
        F.when(revisit, _lines("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">")))).otherwise(""),
        _lines(F.concat(F.lit("WARC-Target-URI: "), url), f"WARC-Date: {captured_at}", F.concat(F.lit("WARC-Payload-Digest: sha1:"), _base32_sha1(F.col("html").cast("binary"))), "Content-Type: application/http; msgtype=response"),
    )
    record = rows.select(header.alias("header"), body.alias("body"))
    record = record.select(F.concat("header", _lines(F.concat(F.lit("Content-Length: "), F.octet_length("body")), ""), "body", F.lit(_END)).alias("value"))
    record.write.text(path, compression="gzip", lineSep=_END)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that pages of one domain sort together: ``com,example)/path``."""
    host, slash, rest = url.partition("://")[2].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + rest if host else url


def _entries(archive: str, content: bytes) -> Iterator[tuple]:
    """Index entries of an archive; digests and sizes are those of the payloads as read."""
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            fields = _fields(file)
            left = int(fields["content-length"])
            http, at = {}, file.tell()
            file.readline()
            http = _fields(file)
            left -= file.tell() - at
            kind, digest, size = fields["warc-type"], fields["warc-payload-digest"].partition(":")[2], int(http["content-length"])
            if kind == "response":
                sha, size = hashlib.sha1(), left
                while left:
                    part = file.read(min(left, 1 << 20))
                    if not part:
                        raise EOFError(f"{archive} ends inside a record")
                    sha.update(part)
                    left -= len(part)
                found = base64.b32encode(sha.digest()).decode()
                if found != digest:
                    raise ValueError(f"{archive}: payload of {fields['warc-record-id']} doesn't match its digest")
            number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
            url = fields["warc-target-uri"]
            yield url_key(url), fields["warc-date"], number("warc-record-id"), url, size, digest, kind, number("warc-refers-to")


def _fields(file: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    out = {}
    while line := file.readline().decode().rstrip(_END):
        name, _, value = line.partition(":")
        out[name.lower()] = value.strip()
    return out


def _table(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(_FIELDS), _FIELDS)], schema=_FIELDS)


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            archive = path.as_py().rpartition("/")[2]
            entries = sorted(_entries(archive, content.as_py()), key=lambda e: e[:3])
            for at in range(0, len(entries), BATCH):
                yield _table([(*e, archive, at + k) for k, e in enumerate(entries[at : at + BATCH])])


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each new entry plays only the losers on its way to the root."""
    sources = [iter(r) for r in runs]
    heads = [next(s, None) for s in sources]
    n = len(runs)

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and (heads[a][:3], a) < (heads[b][:3], b))

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(sources[best], None)
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*[c.to_pylist() for c in batch.columns]):
            runs.setdefault(entry[8], []).append(entry)
    for run in runs.values():
        run.sort(key=lambda e: e[9])  # the shuffle may deliver parts of a run in any order
    ready: list[tuple] = []
    for entry in merge_runs([runs[name] for name in sorted(runs)]):
        ready.append(entry)
        if len(ready) == BATCH:
            yield _table(ready)
            ready = []
    yield _table(ready)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures under path, ordered by URL key, capture time and page_id over the whole result."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = archives.mapInArrow(_sorted_runs, _INDEX).checkpoint()
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merge, _INDEX)


def archive_pages(pages: DataFrame, path: str | None = None, captured_at: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Archive the pages under path (by default a new shared folder) and return the index read from the archives."""
    path = path or work_dir(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at)
    return read_index(pages.sparkSession, path)
