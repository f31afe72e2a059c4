"""Web archives (WARC 1.1): writing captures, reading records, and assembling transactions.

A capture is stored as three records: the request, the response (or a ``revisit`` of an
earlier response with the same payload) and metadata about the capture. Request and metadata
name the response in ``WARC-Concurrent-To``. Reading back gives single records in any order; they
are joined through those identifiers into one nested row per capture.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.common import BATCH_BYTES, bound_batches, saved

#: Payloads shorter than this are always stored; a revisit record would be as large.
MIN_REVISIT_BYTES = 100
#: Captures of one archive file, which bound its size; a reader holds one file at a time.
CAPTURES_PER_FILE = 2000
#: The profile that the WARC standard names for revisits with an identical payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END = "\r\n"
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
}


def _record(fields: dict[str, Column], content_type: str, block: Column) -> Column:
    """One record; a field without a value is left out, and line ends cannot break out of a field."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\r\n]", " "), F.lit(_END))
        for name, value in fields.items()
    ]
    length = F.octet_length(block).cast("string")
    head = F.concat(F.lit(f"WARC/1.1{_END}"), *[F.coalesce(line, F.lit("")) for line in lines])
    tail = F.concat(F.lit(f"Content-Type: {content_type}{_END}Content-Length: "), length, F.lit(_END * 2), block)
    return F.concat(head, tail)


def write_captures(pages: DataFrame, path: str, date: str, compression: str = "gzip") -> None:
    """Archive ``pages`` (page_id, url, html) into the new folder ``path``.

    Of the pages with the same payload of at least 100 bytes, the one with the smallest page_id is
    stored and the others revisit it; a missing html counts as empty, repeated rows are separate
    captures, and other columns are ignored. Payloads are UTF-8 text.
    """
    run = uuid.uuid4().hex[:12]
    name = lambda role, row: F.concat(F.lit(f"<urn:capture:{run}:{role}:"), row.cast("string"), F.lit(">"))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    shared = (
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.min(F.struct(F.col("page_id").isNull(), "page_id", "row")).alias("kept"))
        .where("n > 1")
        .select("digest", F.col("kept.row").alias("kept"))
    )
    # Saved so that its size is known: few enough shared payloads are broadcast, and the pages stay in place.
    rows = rows.join(saved(shared, "shared-payloads"), "digest", "left")
    revisit = F.col("kept").isNotNull() & (F.col("kept") != F.col("row"))
    response = name("response", F.col("row"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(_END * 2),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    records = F.array(
        _record(
            {
                "WARC-Type": F.lit("request"),
                "WARC-Record-ID": name("request", F.col("row")),
                "WARC-Concurrent-To": response,
                **common,
            },
            "application/http; msgtype=request",
            F.lit(f"GET / HTTP/1.1{_END * 2}"),
        ),
        _record(
            {
                "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
                "WARC-Record-ID": response,
                "WARC-Profile": F.when(revisit, F.lit(SAME_PAYLOAD)),
                "WARC-Refers-To": F.when(revisit, name("response", F.col("kept"))),
                "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
                **common,
            },
            "application/http; msgtype=response",
            http,
        ),
        _record(
            {
                "WARC-Type": F.lit("metadata"),
                "WARC-Record-ID": name("metadata", F.col("row")),
                "WARC-Concurrent-To": response,
                **common,
            },
            "application/warc-fields",
            F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_END)), F.lit("")),
        ),
    )
    writer = rows.select(F.explode(records)).write.option("lineSep", _END * 2)
    writer.option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path, compression=compression)


def unpacked(content: bytes) -> Iterator[bytes]:
    """The file in pieces, inflated if it is gzip, whether as one member or one for each record."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content:
        member = zlib.decompressobj(31)
        data = member.decompress(content, BATCH_BYTES)
        while data or member.unconsumed_tail:
            yield data
            data = member.decompress(member.unconsumed_tail, BATCH_BYTES)
        if not member.eof:
            raise ValueError("the archive file ends inside a compressed member")
        content = member.unused_data


def parse_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of a file."""
    held, at = bytearray(), 0

    def need(until: int) -> bool:
        nonlocal at
        while len(held) < until:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        if at > BATCH_BYTES:  # what is done with goes in large steps
            del held[:at]
            at = 0
        while need(at + 2) and held[at : at + 2] == b"\r\n":
            at += 2
        if not need(at + 1):
            return
        while (end := held.find(b"\r\n\r\n", at)) < 0:
            if not need(len(held) + 1):
                raise ValueError("the archive file ends inside a record's header")
        lines = held[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"expected a record, found {lines[0][:40]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start, size = end + 4, int(fields["content-length"])
        if not need(start + size):
            raise ValueError("the archive file ends inside a record")
        yield fields, bytes(held[start : start + size])
        at = start + size


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``, in no order: identifiers, type, block and payload length.

    For HTTP blocks, ``payload`` is the body and ``payload_bytes`` its full length, which a revisit
    states without holding the body; for other blocks they describe the block. A damaged file raises an error.
    """
    bound_batches(spark)
    names = [*_FIELDS, "payload_bytes", "payload"]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [*[pa.string()] * len(_FIELDS), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in files:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_records(unpacked(content.as_py())):
                    length, payload = len(block), block
                    if fields.get("content-type", "").startswith("application/http"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        http = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
                        length = int(http.get(b"content-length", len(payload)))
                    rows.append((*(fields.get(f) for f in _FIELDS.values()), length, payload))
                    size += len(payload)
                    if size > BATCH_BYTES // 4 or len(rows) >= 5000:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = ", ".join(f"{c} string" for c in _FIELDS) + ", payload_bytes long, payload binary"
    return files.mapInArrow(run, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``response``, and arrays ``requests`` and ``metadata``.

    Records belong together if they name the same record in ``concurrent_to`` or are that record.
    A capture without a response record keeps its other records, with ``response`` null.
    """
    records = records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))
    nested = F.struct(*[c for c in records.columns if c not in ("capture_id", "concurrent_to")])
    is_response = F.col("record_type").isin("response", "revisit")
    responses = records.where(is_response).select("capture_id", nested.alias("response"))
    others = (
        records.where(~is_response)
        .groupBy("capture_id")  # a few records each
        .agg(
            F.collect_list(F.when(F.col("record_type") == "request", nested)).alias("requests"),
            F.collect_list(F.when(F.col("record_type") != "request", nested)).alias("metadata"),
        )
    )
    return responses.join(others, "capture_id", "full")
