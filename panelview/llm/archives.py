"""WARC archives of web pages and the globally ordered history of their captures.

Pages are written as gzipped WARC records, repeated payloads as revisits of the
first one. Each archive is sorted by URL key, so reading it back gives a sorted
run of captures. The runs are cut at common borders and every range is merged
from its slices with a tree of losers, which leaves one history in order of URL
key and time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelview.llm.storage import fresh_folder, stored
from panelview.llm.url_filter import with_host_and_path

ARCHIVE_BYTES = 64 << 20
ROWS_PER_RANGE = 50_000
UNPRINTABLE = re.compile(r"[\x00-\x20\x7f-\x9f  ]")
CAPTURE = (
    "run string, position long, url_key string, url string, captured string, page_id long, payload_bytes long, "
    "payload_digest string, record_type string, refers_to long"
)
NAMES = [c.split()[0] for c in CAPTURE.split(", ")]


def url_key(host: Column, path: Column) -> Column:
    """The host's labels from the top-level domain down, then the path: pages of a site sort together."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def payload_digest(payload: bytes) -> str:
    """Base32 of the SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, captured: str, payload: bytes, first: int | None) -> bytes:
    """One gzipped WARC record: a response, or a revisit of page ``first`` without the payload.

    Control characters and spaces in the URL are percent-encoded.
    """
    digest = payload_digest(payload)
    target = UNPRINTABLE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + payload if first is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if first is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{first}>",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 5, mtime=0)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark takes it to be on."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return str(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found))


def arrow_uri(uri: str) -> str:
    """A qualified path under the name that Arrow has for its file system."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def capture_time(pages: DataFrame, default: str) -> Column:
    """Time of each page in ISO form and UTC; ``default`` where it has none, or none that can be read."""
    if "captured" not in pages.columns:
        return F.lit(default)
    utc = F.to_utc_timestamp(F.col("captured").try_cast("timestamp"), F.current_timezone())
    return F.coalesce(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(default))


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, captured: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives in the shared folder and list them (archive, records).

    A null html is an empty payload. Of pages with equal payloads of at least
    ``min_revisit_bytes`` the smallest page_id is the response; rows that share that id
    are responses too, and so is every page without an id. Each archive is sorted
    by URL key. ``captured`` is the time of pages that carry none in a column of
    that name (a timestamp, or text that reads as one). The list names the files of finished tasks only, so files that a
    lost task left behind are never read.
    """
    folder = qualified(pages.sparkSession, fresh_folder(pages.sparkSession, "warc"))
    html = F.coalesce("html", F.lit(""))
    rows = with_host_and_path(pages.select("page_id", "url", html.alias("html"), capture_time(pages, captured).alias("captured")))
    rows = rows.withColumn("digest", F.sha1("html"))
    long_enough = F.octet_length("html") >= min_revisit_bytes
    digests = stored(rows.where(long_enough).select("page_id", "digest"), "payload-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_uri(folder))
        store.create_dir(root, recursive=True)
        out, name, written, records = None, "", 0, 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "captured", "html", "first"))):
                if out is None:
                    name, written, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record(row[0], row[1], row[2], row[3], row[4])
                out.write(data)
                written, records = written + len(data), records + 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

    ordered = (
        rows.join(revisits, ["page_id", "digest"], "left")
        .withColumns({"url_key": url_key(F.col("host"), F.col("path")), "html": F.col("html").cast("binary")})
        .sortWithinPartitions("url_key", "captured", "page_id")
        .select("page_id", "url", "captured", "html", "first")
    )
    return stored(ordered.mapInArrow(write, "archive string, records long"), "archives")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a gzipped WARC file, one at a time."""
    ahead, unzip, data = b"", zlib.decompressobj(31), bytearray()
    while chunk := ahead or stream.read(1 << 20):
        data += unzip.decompress(chunk)
        ahead = unzip.unused_data
        if unzip.eof:
            head, _, rest = bytes(data).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[: int(headers["Content-Length"])]
            unzip, data = zlib.decompressobj(31), bytearray()


def read_archives(archives: DataFrame) -> DataFrame:
    """The captures in ``archives``, each file a sorted run, with length and digest of the full payload.

    A response's length and digest are those of the bytes read. A revisit's are
    those its record gives for the payload it repeats.
    """
    number = re.compile(r"-?\d+")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["archive"].to_pylist()):
            store, file = fs.FileSystem.from_uri(arrow_uri(path))
            rows: list[tuple] = []
            with store.open_input_stream(file, compression=None) as stream:
                for at, (head, block) in enumerate(records_of(stream)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    fresh = head["WARC-Type"] == "response"
                    size = len(payload) if fresh else int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = payload_digest(payload) if fresh else head["WARC-Payload-Digest"].removeprefix("sha1:")
                    named = number.search(head["WARC-Record-ID"])
                    page = int(named[0]) if named else None
                    first = None if fresh else int(number.search(head["WARC-Refers-To"])[0])
                    target = head["WARC-Target-URI"]
                    rows.append((path, at, None, target, head["WARC-Date"], page, size, digest, head["WARC-Type"], first))
                    if len(rows) == 10_000:
                        yield _batch(rows)
                        rows = []
            yield _batch(rows)

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    keyed = with_host_and_path(spread.mapInArrow(read, CAPTURE))
    return keyed.withColumn("url_key", url_key(F.col("host"), F.col("path"))).select(*NAMES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string()}
    kinds = [types[c.split()[1]] for c in CAPTURE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=NAMES)


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Items of sorted ``runs`` in order, found with a tree of losers: one comparison a level for each item."""
    heads = [next(r, None) for r in runs]
    k = len(runs)

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    losers = [-1] * k
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node and losers[node] >= 0:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[node] = winner
    while k and heads[losers[0]] is not None:
        winner = losers[0]
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        losers[0] = winner


def merge_captures(captures: DataFrame) -> DataFrame:
    """``captures`` in global order of url_key, captured and page_id, merged from their sorted runs.

    The order runs through the partitions. A URL with very many captures spans
    several ranges, since time and page are part of the borders.
    """
    ranges = captures.count() // ROWS_PER_RANGE + 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        run = table["run"].to_pylist()
        # Pages without an id come first, as in Spark's order.
        pages = [(page is not None, page) for page in table["page_id"].to_pylist()]
        keys = list(zip(table["url_key"].to_pylist(), table["captured"].to_pylist(), pages, range(len(run))))
        cuts = [0, *(i for i in range(1, len(run)) if run[i] != run[i - 1]), len(run)]
        order = [key[-1] for key in merge_runs([iter(keys[a:b]) for a, b in zip(cuts, cuts[1:])])]
        yield from table.take(pa.array(order)).to_batches(max_chunksize=10_000)

    slices = captures.repartitionByRange(ranges, "url_key", "captured", "page_id").sortWithinPartitions("run", "position")
    return slices.mapInArrow(merge, captures.schema)


def capture_history(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, read the archives back and return all captures in global order."""
    return merge_captures(stored(read_archives(write_archives(pages, min_revisit_bytes)), "captures"))
