"""Web archives: write pages as WARC records, read them back, and merge their indexes.

Archives are files of records in any order.  Each record is compressed on its own, so
it can be read by its offset and length.  Each file's index is a run sorted
by URL key and capture time.  The runs are dealt into ranges of keys, and each
range merges its runs with a loser tree, which gives every URL's captures in
order over all archives.
"""

import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
PAGES_PER_FILE = 5_000
# A gzip member of fewer bytes ends with a zero byte, the highest one of its size.
MEMBER_BYTES = 1 << 24
_PAGE_URN = "urn:page:"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write it: five hex digits make four characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top down, then the path; case and ``www`` don't count."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?", "")
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"),
                    F.regexp_replace(plain, r"^[^/?#]*", ""))


def mark_revisits(pages: DataFrame, html: str = "html", page_id: str = "page_id", url: str = "url",
                  captured: Column | None = None, least_bytes: int = 0) -> DataFrame:
    """Captures with their payload; of equal payloads the one with the least page id is the original.

    Columns: ``page_id, url, captured, payload, digest, refers_to``; the last is
    null for originals and for payloads under ``least_bytes``.  Null pages have an
    empty payload.  ``captured`` is a timestamp; without it, and where it is null,
    the capture dates from 1970.
    """
    epoch = F.timestamp_seconds(F.lit(0))
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(captured, epoch).alias("captured") if captured is not None else epoch.alias("captured"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    first = (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1"))
    return (rows.join(first.drop("n"), "digest", "left")
            .withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
            .withColumn("refers_to", F.expr("CASE WHEN first_id <> page_id THEN first_id END"))
            .drop("first_id"))


def warc_records(captures: DataFrame) -> DataFrame:
    """The text of one WARC record per capture."""
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size,
                    F.lit(RECORD_END))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, "payload")).otherwise(http)
    # White space and control characters would break the header line.
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    return captures.withColumn("block", block).select(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                        F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE_URN}"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Profile", F.when(F.col("refers_to").isNotNull(), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit(RECORD_END), "block", F.lit(RECORD_END)).alias("value"))


def compressed_record(record: bytes) -> bytes:
    """One gzip member, or several for a very long record; the last byte is always zero."""
    members = []
    for start in range(0, max(len(record), 1), MEMBER_BYTES - 1):
        packer = zlib.compressobj(4, wbits=31)
        members.append(packer.compress(record[start:start + MEMBER_BYTES - 1]) + packer.flush())
    return b"".join(members)


def write_archives(captures: DataFrame, path: str, pages_per_file: int = PAGES_PER_FILE) -> None:
    """Write one or more compressed WARC files per partition to a new folder, on any file system Spark can write."""

    def compress(batches):
        for batch in batches:
            for record in batch.column(0):
                # The text writer ends each row with a separator: the zero byte left out here.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([compressed_record(record.as_buffer().to_pybytes())[:-1]], pa.binary())], names=["value"])

    (warc_records(captures).mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", pages_per_file).text(path))


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at a place, and where it ends."""
    reader, parts = zlib.decompressobj(wbits=31), []
    while not reader.eof:
        if at >= len(data):
            raise ValueError("the archive ends within a record")
        parts.append(reader.decompress(data[at:at + (1 << 16)]))
        at = min(at + (1 << 16), len(data))
    return b"".join(parts), at - len(reader.unused_data)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], int, int, bytes]]:
    """Header fields, offset, compressed length and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        record, stop = _member(data, at)
        while (head := record.find(b"\r\n\r\n")) < 0:
            part, stop = _member(data, stop)
            record += part
        fields = dict(line.split(": ", 1) for line in record[:head].decode("utf-8").split("\r\n")[1:])
        start, size, more = head + 4, int(fields["Content-Length"]), [record]
        missing = start + size + len(RECORD_END) - len(record)
        while missing > 0:
            part, stop = _member(data, stop)
            more.append(part)
            missing -= len(part)
        yield fields, at, stop - at, b"".join(more)[start:start + size]
        at = stop


_INDEX = pa.schema([
    ("url", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of all records of a folder of archives.

    Columns: ``url_key, url, captured, page_id, record_type, payload_bytes,
    payload_digest, refers_to, archive, offset, length``.  The digest of responses
    is taken from the payload that was read; one that differs from the header
    raises an error.  Revisits repeat size and digest of the full payload.
    """

    def page(name: str | None) -> int | None:
        number = (name or "")[len(_PAGE_URN) + 1:-1]
        return int(number) if number else None

    def entries(batches):
        import base64
        import hashlib

        for batch in batches:
            for archive, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for fields, offset, length, block in parse_records(data):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    if fields["WARC-Type"] == "response" and (
                            len(payload) != size
                            or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"damaged record at {offset} of {archive}")
                    rows.append((fields.get("WARC-Target-URI"), fields["WARC-Date"], page(fields["WARC-Record-ID"]),
                                 fields["WARC-Type"], size, digest, page(fields.get("WARC-Refers-To")),
                                 archive, offset, length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(_INDEX)], schema=_INDEX)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return (files.mapInArrow(entries, "url string, captured string, page_id long, record_type string, "
                             "payload_bytes long, payload_digest string, refers_to long, archive string, "
                             "offset long, length long")
            .select(url_key(F.col("url")).alias("url_key"), "*"))


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of log2(runs) matches.

    Equal entries come in the order of their runs.
    """
    sources = [iter(run) for run in runs]
    width = 1 << max(len(sources) - 1, 0).bit_length()
    # A head sorts after all others once its run is used up.
    heads = [_head(sources[k] if k < len(sources) else iter(()), k) for k in range(width)]
    losers = [0] * width

    def play(node: int) -> int:
        if node >= width:
            return node - width
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if heads[left] <= heads[right] else (right, left)
        return winner

    winner = play(1)
    while not heads[winner][0]:
        yield heads[winner][1]
        heads[winner] = _head(sources[winner], winner)
        node = (winner + width) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def _head(source: Iterator[tuple], run: int) -> tuple:
    entry = next(source, None)
    return (entry is None, entry or (), run)


def capture_histories(index: DataFrame) -> DataFrame:
    """All index entries in the order of URL key, capture time and page.

    Partitions hold consecutive ranges, so the written table is in order as a whole.
    A URL with very many captures spreads over ranges by time and page.
    """
    key = ["url_key", "captured", "page_id"]
    names = index.columns
    at = [names.index(k) for k in key]
    archive = names.index("archive")

    def order(row):
        return tuple((row[k] is not None, row[k] if row[k] is not None else 0) for k in at)

    def merge(batches):
        runs: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[archive], []).append((order(row), row))
        held = []
        for run in runs.values():
            run.sort(key=lambda entry: entry[0])  # a shuffle may deliver the blocks of a run out of order
        for _, row in merge_runs([runs[name] for name in sorted(runs)]):
            held.append(row)
            if len(held) == 10_000:
                yield _rows(held, schema)
                held = []
        if held:
            yield _rows(held, schema)

    return (index.repartitionByRange(*key).mapInArrow(merge, index.schema))


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
