"""Web archives (WARC 1.1) and their global capture index.

Pages are written as compressed archives, one per task, a gzip member per
record.  Of pages with the same payload, the one with the smallest id is
stored as a response and the others as revisits that refer to it.

Reading an archive gives a run: an entry for each capture, sorted by URL
key and capture time.  The index merges all runs: a range of the key space
goes to each task, which merges its pieces of the runs with a loser tree,
so the index as a whole is in order: a URL's captures are neighbours, in
time order.

NULL html is an empty payload; a NULL id or time stays empty.  A NULL or broken URL sorts under its own
text.  Rows that repeat the smallest id of a payload are all responses.  An
empty table gives no archives and an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.files import attempt_file, batches, file_system
from tidewater.session import run_dir

#: Payloads shorter than this are always stored.
REVISIT_BYTES = 0
FIRST_CAPTURE = "2026-01-01 00:00:00"
GZIP = 31  # zlib's window bits for a gzip member
READ_BYTES = 1 << 20

ARCHIVES = pa.schema([("path", pa.string()), ("records", pa.int64())])
ENTRY = pa.schema([
    ("url_key", pa.string()), ("captured", pa.string()), ("path", pa.string()), ("offset", pa.int64()),
    ("length", pa.int64()), ("page_id", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
ENTRY_DDL = ("url_key string, captured string, path string, offset long, length long, page_id long, record_type string, "
             "payload_bytes long, payload_digest string, refers_to long, url string")
ORDER = ["url_key", "captured", "path", "offset"]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str) -> str:
    """A key that sorts a site's hosts and paths together:
    ``org,example,www)/path?query``."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "") if host else url


def record(page_id: int, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header, which
    tells the payload's length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        header.append("WARC-Target-URI: " + quote(url, safe="%!#$&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member of a file."""
    store, path = file_system(path)
    with store.open_input_stream(path) as source:
        data, offset = source.read(READ_BYTES), 0
        while data:
            unpacker, parts, size = zlib.decompressobj(GZIP), [], 0
            while True:
                parts.append(unpacker.decompress(data))
                size += len(data) - len(unpacker.unused_data)
                data = unpacker.unused_data or source.read(READ_BYTES)
                if unpacker.eof:
                    break
                if not data:
                    raise ValueError(f"{path}: the record at {offset} is cut off")
            yield offset, size, b"".join(parts)
            offset += size


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])


def entries(path: str) -> list[tuple]:
    """An archive's run: its captures, sorted, as rows of ``ENTRY``.
    Payloads are checked against their digests."""
    run = []
    for offset, length, content in members(path):
        head, _, block = content.partition(b"\r\n\r\n")
        warc = _headers(head)
        http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
        kind, sha1 = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and digest(payload) != sha1:
            raise ValueError(f"{path}: the payload at {offset} doesn't match its digest")
        refers = warc.get("WARC-Refers-To")
        url = warc.get("WARC-Target-URI", "")
        run.append((url_key(url), warc["WARC-Date"], path, offset, length, _page(warc["WARC-Record-ID"]), kind,
                    int(_headers(http)["Content-Length"]), sha1, refers and _page(refers), url))
    return sorted(run, key=lambda e: e[:len(ORDER)])


def _page(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def merge_runs(runs: list[Iterator[tuple]], width: int = len(ORDER)) -> Iterator[tuple]:
    """Merge sorted runs by their first ``width`` fields with a loser tree:
    each inner node holds the loser of its match, so the next row costs one
    comparison per level."""
    count, heads = len(runs), [next(run, None) for run in runs]
    losers: list[int | None] = [None] * max(count, 1)

    def first(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a][:width] <= heads[b][:width])

    def play(run: int) -> None:
        node = (run + count) // 2
        while node:
            other = losers[node]
            if other is None:  # while the tree is built, the first to come waits
                losers[node] = run
                return
            if first(other, run):
                losers[node], run = run, other
            node //= 2
        losers[0] = run

    for run in range(count):
        play(run)
    while count and (row := heads[winner := losers[0]]) is not None:
        yield row
        heads[winner] = next(runs[winner], None)
        play(winner)


def _rows(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for part in parts:
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def write_archives(pages: DataFrame, folder: str, captured: Column, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder`` and
    return the list of archives, which is stored beside them."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", F.coalesce(F.date_format(captured, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")).alias("captured"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"))
    firsts = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    refers = F.when((F.octet_length("payload") >= revisit_bytes) & (F.col("first") < F.col("page_id")), F.col("first"))

    def task(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = attempt_file(f"{folder}/archives", ".warc.gz")
        count = 0
        with store.open_output_stream(path) as out:
            for row in _rows(parts):
                out.write(record(*row))
                count += 1
        if count:
            yield from batches([(path, count)], ARCHIVES)

    (rows.join(firsts, "sha1").select("page_id", "url", "captured", "payload", refers.alias("refers_to"))
     .mapInArrow(task, "path string, records long").write.parquet(f"{folder}/list"))
    return pages.sparkSession.read.schema("path string, records long").parquet(f"{folder}/list")


def capture_index(archives: DataFrame) -> DataFrame:
    """All captures of ``archives``, ordered over all partitions by URL key
    and time."""
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, _ in _rows(parts):
            yield from batches(entries(path), ENTRY)

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come run by run and, within a run, in order."""
        runs: dict[str, list[tuple]] = {}
        for row in _rows(parts):
            runs.setdefault(row[2], []).append(row)
        yield from batches(merge_runs([iter(run) for run in runs.values()]), ENTRY)

    folder = run_dir(archives.sparkSession, "capture-runs")
    archives.repartition(tasks).mapInArrow(read, ENTRY_DDL).write.parquet(folder)
    runs = archives.sparkSession.read.schema(ENTRY_DDL).parquet(folder)
    return (runs.repartitionByRange(tasks, *ORDER).sortWithinPartitions("path", *ORDER)
            .mapInArrow(merge, ENTRY_DDL))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and return the captures
    in index order.  Pages carry no time; page n counts as taken n seconds
    after ``FIRST_CAPTURE``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    captured = F.lit(FIRST_CAPTURE).cast("timestamp") + F.make_dt_interval(secs=F.col("page_id"))
    archives = write_archives(pages, run_dir(spark, "archives"), captured)
    return capture_index(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                          "url_key", "captured", "path", "offset", "length")
