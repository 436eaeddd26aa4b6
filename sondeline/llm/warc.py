"""Write pages to WARC archives and read them back, reassembling segmented records."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    first,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sondeline.llm import warc_format
from sondeline.llm.frames import broadcast_if_small, prepare_for_udf
from sondeline.operators.groups import skew_safe_join
from sondeline.sources.files import Folder
from sondeline.workspace import save_pass

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_record string, "
    "segments int, problem string, payload_digest string, payload_bytes long, payload binary"
)

_SEGMENT_SCHEMA = (
    "origin string, number long, total long, fields map<string, string>, block binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Layout:
    """WARC serialization options. Each file holds at most ``records_per_file`` segments."""

    segment_bytes: int = 16_384
    chunk_bytes: int = 4096
    records_per_file: int = 4096
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"

    def __post_init__(self):
        if not (1 <= self.segment_bytes <= 8 << 20 and self.chunk_bytes >= 1):
            raise ValueError(
                "Segments must hold from 1 byte to 8 MiB, and chunks at least 1 byte."
            )

    def records(
        self,
        page_id: int | None,
        url: str | None,
        payload: bytes,
        original_id: int | None,
    ) -> Iterator[bytes]:
        """Yield the segments of a page's response record, or of its revisit of ``original_id``."""
        digest = warc_format.payload_digest(payload)
        target_uri = _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or _DEFAULT_URL
        )
        common_fields = {"WARC-Date": self.date, "WARC-Target-URI": target_uri}
        record_id = _record_id(page_id, digest)
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common_fields,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        block = warc_format.build_http_header()
        if original_id in (None, page_id):
            block += warc_format.encode_chunked(payload, self.chunk_bytes)
        else:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original_id, digest),
            }

        starts = range(0, len(block), self.segment_bytes)
        for segment_number, start in enumerate(starts, 1):
            if segment_number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _record_id(page_id, digest, segment_number),
                    **common_fields,
                    "WARC-Segment-Origin-ID": record_id,
                    "WARC-Segment-Total-Length": (
                        len(block) if segment_number == len(starts) else None
                    ),
                }
            fields["WARC-Segment-Number"] = segment_number if len(starts) > 1 else None
            yield warc_format.format_record(
                fields, block[start : start + self.segment_bytes]
            )


def write_archives(
    pages: DataFrame, output_dir: str, layout: Layout = Layout()
) -> None:
    """Append ``page_id``, ``url``, ``html`` rows to ``output_dir`` as records in ``.warc.gz`` files.

    The payload is the UTF-8 encoded HTML, or empty for null HTML. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits. Large records are split into segments, which may span files. A
    missing URL is written as ``about:blank`` and a missing id is omitted. Duplicate rows produce
    duplicate records, other columns are ignored, and empty input produces no records.
    """
    payload = coalesce(col("html"), lit("")).cast("binary").alias("payload")
    payloads = prepare_for_udf(
        pages.select(col("page_id").cast("long"), "url", payload)
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    originals = save_pass(
        payloads.where(length("payload") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    with_originals = skew_safe_join(
        payloads, broadcast_if_small(originals), ["content"]
    ).drop("content")

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        for page in _iter_rows(batches):
            for record in layout.records(*page):
                yield (zlib.compress(record, level=1, wbits=31)[:-1],)

    # Spark's text writer commits files safely on any file system, but requires a line separator.
    # A gzip member under 16 MiB ends with a zero byte, so strip it and write it as the separator.
    lines = _map_rows(with_originals, to_gzip_members, "member binary").select(
        col("member").cast("string")
    )
    target_dir = Folder(pages.sparkSession, output_dir)
    with target_dir.temporary("_writing") as staging_dir, ThreadPoolExecutor(
        16
    ) as pool:
        writer = lines.write.mode("append").option(
            "maxRecordsPerFile", layout.records_per_file
        )
        writer.text(staging_dir.path, compression="none", lineSep="\0")

        def publish(name: str) -> None:
            (staging_dir / name).move_to(
                target_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )

        list(pool.map(publish, staging_dir.names()))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the plain or gzipped archives in ``input_dir``, returning one row per logical record.

    Segments are grouped by origin id across files, deduplicated, and concatenated in segment order.
    Only segmented records are shuffled. HTTP headers and chunked framing are then removed, and the
    payload is validated against its declared SHA-1.

    Corrupt records are never silently dropped. They have a null payload and ``problem`` set to
    ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``, ``broken_framing`` or
    ``wrong_digest``. The unparseable remainder of a file is reported as ``unreadable_file``, with
    the file path in ``url``. Each task holds one compressed file and one record in memory at a
    time. An empty directory produces no rows.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.load(input_dir).select("path", "content")

    segment = struct("number", "block")
    groups = (
        _map_rows(files, _read_segments, _SEGMENT_SCHEMA)
        .groupBy("origin")
        .agg(
            first("fields", ignorenulls=True).alias("fields"),
            F.max("total").alias("total"),
            sort_array(collect_set(segment)).alias("parts"),
        )
    )
    validated = groups.selectExpr(
        "origin",
        "fields",
        "parts.block AS blocks",
        """CASE
            WHEN size(array_distinct(parts.number)) < size(parts) THEN 'conflicting_segments'
            WHEN total IS NULL OR parts.number != sequence(1L, size(parts)) THEN 'missing_segment'
            WHEN total != aggregate(parts, 0L, (sum, part) -> sum + length(part.block))
                THEN 'wrong_total_length'
        END AS problem""",
    )
    unsegmented = _map_rows(files, _read_unsegmented_records, RECORD_SCHEMA)
    return unsegmented.unionByName(
        _map_rows(validated, _reassemble_records, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, whose page id becomes ``refers_to``.

    Drop ``payload`` first if only sizes and digests are needed. If the response is missing or
    corrupt, the revisit's ``problem`` is set to ``missing_original``.
    """
    records = save_pass(records)
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    responses = (
        records.where(
            "record_type = 'response' AND problem IS NULL AND record_id IS NOT NULL"
        )
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(first(struct("page_id", *payload_cols)).alias("response"))
    )
    is_revisit = expr("record_type <=> 'revisit'")
    revisits = skew_safe_join(
        records.where(is_revisit), responses, ["refers_to_record"]
    ).withColumns(
        {
            **{name: col("response")[name] for name in payload_cols},
            "refers_to": col("response.page_id"),
            "problem": expr(
                "coalesce(problem, if(response IS NULL, 'missing_original', NULL))"
            ),
        }
    )
    non_revisits = records.where(~is_revisit)
    return non_revisits.unionByName(revisits.drop("response"), allowMissingColumns=True)


def _record_id(page_id: int | None, digest: str, segment_number: int = 1) -> str:
    """Build a deterministic id, so task retries reproduce it and revisits can derive it."""
    key_hash = hashlib.sha1(f"{page_id}/{digest}/{segment_number}".encode()).digest()
    return f"<{uuid.UUID(bytes=key_hash[:16], version=5).urn}>"


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *((value.as_py() for value in column) for column in batch.columns)
        )


def _map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Apply ``func`` with size-bounded output batches. It must yield tuples ending in bytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in rows:
            buffer.append(row)
            buffered_bytes += len(row[-1] or b"") + 512
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(lambda batches: to_batches(func(batches)), schema)


def _read_raw_records(
    files: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each record's fields and block. A truncated or corrupt file ends with a null block."""
    for path, content in _iter_rows(files):
        stream = io.BytesIO(content)
        if content.startswith(b"\x1f\x8b"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
        try:
            yield from warc_format.parse_records(stream)
        except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
            yield {"warc-target-uri": path}, None


def _read_unsegmented_records(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for fields, block in _read_raw_records(files):
        if "warc-segment-number" not in fields:
            yield _decode_record(
                fields, block, 1, "unreadable_file" if block is None else None
            )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for fields, block in _read_raw_records(files):
        if "warc-segment-number" in fields:
            origin_id = fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            )
            segment_number = _parse_int64(fields["warc-segment-number"])
            total_length = _parse_int64(fields.get("warc-segment-total-length"))
            yield origin_id, segment_number, total_length, (
                fields if segment_number == 1 else None
            ), block


def _reassemble_records(groups: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for origin_id, fields, blocks, problem in _iter_rows(groups):
        fields = dict(fields or {"warc-record-id": origin_id})
        yield _decode_record(fields, b"".join(blocks), len(blocks), problem)


def _parse_int64(text: str | None) -> int | None:
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _decode_record(
    fields: dict, block: bytes | None, num_segments: int, problem: str | None
) -> tuple:
    """Decode and validate a record, returning a row that matches ``RECORD_SCHEMA``."""
    record_type = fields.get("warc-type")
    payload = None
    digest = None
    if problem is None and record_type != "revisit":
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
        algorithm, _, expected_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        if payload is None:
            problem = "broken_framing"
        else:
            digest = warc_format.payload_digest(payload)
            if (
                algorithm == "SHA1"
                and len(expected_digest) == len(digest)
                and expected_digest != digest
            ):
                payload = None
                digest = None
                problem = "wrong_digest"
    return (
        fields.get("warc-record-id"),
        record_type,
        _parse_int64(fields.get("page-id")),
        fields.get("warc-target-uri"),
        fields.get("warc-refers-to"),
        num_segments,
        problem,
        digest,
        None if payload is None else len(payload),
        payload,
    )
