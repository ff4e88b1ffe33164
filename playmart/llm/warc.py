"""Write web pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm import warc_format
from playmart.llm.frames import (
    repartition_small_input_by_key,
    settle,
    use_small_batches,
)
from playmart.llm.words import split_batches
from playmart.operators.frames import union_by_name
from playmart.operators.skew import lookup_join
from playmart.sources.storage import Folder

_HEAD = {
    "file": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "referred_id": pa.string(),
    "stated_digest": pa.string(),
}
_SEGMENT = {"origin_id": pa.string(), "segment": pa.int64(), "total_length": pa.int64()}
_RECORDS = pa.schema(
    {**_HEAD, **_SEGMENT, "block": pa.binary(), "problem": pa.string()}
)
_DECODED = pa.schema(
    {
        **_HEAD,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_A_FIELD = re.compile(r"[\s\x00-\x1f\x7f]")
_RECORDS_PER_BATCH = 1024
_BYTES_PER_BATCH = 4 << 20
# Compressed archives are streamed in chunks split inside "WARC/", so a truncated archive never looks complete.
_BEFORE_CUT, _CUT = b"W", b"ARC/"
_BROKEN_COMPRESSION = "broken compression"


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing pages to WARC archives.

    Identical payloads of at least `least_revisit_bytes` are deduplicated: the page with the largest id is written as
    a response and the others as revisits. A response is encoded in chunks of `chunk_bytes`; if it exceeds
    `segment_bytes`, the rest is written as continuation records, which may be in the next file. Each record is a
    separate gzip member, and a file holds at most `records_per_file` records.
    """

    least_revisit_bytes: int = 0
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    records_per_file: int = 4096
    gzip_level: int = 1
    date: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or not 1 <= self.segment_bytes <= 8 << 20:
            raise ValueError(
                "chunk_bytes and segment_bytes must be positive, and a segment at most 8 MiB"
            )


def write_archives(
    pages: DataFrame, location: str, config: ArchiveConfig | None = None
) -> None:
    """Write rows of `page_id`, `url` and `html` to a new directory of `.warc.gz` files.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL becomes `about:blank`, and whitespace in URLs
    is percent-encoded. Null ids sort first. Duplicate rows are each written, with the same record id.
    """
    use_small_batches(pages.sparkSession)
    config = config or ArchiveConfig()
    payload = coalesce("html", lit("")).cast("binary")
    pages = repartition_small_input_by_key(
        pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload")),
        "page_id",
    )
    pages = pages.withColumn("digest", unhex(sha2("payload", 256)))

    digests = settle(
        pages.where(length("payload") >= config.least_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("response_id"), count("*").alias("pages")
    )
    joined = lookup_join(
        pages,
        settle(groups.where("pages > 1").drop("pages")),
        ["digest"],
        "left",
        origin=digests,
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            records = (
                record
                for page in batch.to_pylist()
                for record in _build_page_records(config, **page)
            )
            yield pa.record_batch(
                {
                    "member": [
                        _truncated_gzip_member(record, config.gzip_level)
                        for record in records
                    ]
                }
            )

    # Spark's text writer copies bytes unchanged, and its commit protocol tolerates executor loss.
    members = joined.mapInArrow(serialize_batches, "member binary").select(
        col("member").cast("string")
    )
    members.write.option("maxRecordsPerFile", config.records_per_file).text(
        location, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, location)
    for file in folder.glob("part-*.txt"):
        folder.rename(file, f"{file.removesuffix('.txt')}.warc.gz")


def read_pages(spark: SparkSession, location: str, strict: bool = False) -> DataFrame:
    """Read one row per response or revisit record from the `.warc` and `.warc.gz` files under a directory.

    Returns `page_id`, `url`, `record_type`, the decoded `payload` with its `payload_bytes` and `payload_digest`
    (base32 SHA-1), and `problem`. A revisit takes the payload of its response, whose page id is in `refers_to`.

    Corrupt data is reported without failing the job: a record that is incomplete or fails validation has a
    `problem` and no payload, and a file that cannot be read to the end produces one such row.

    For archives expected to be valid, `strict` makes Spark retry failed reads and raises an error on any problem.
    """
    captures = reassemble_segments(read_records(spark, location, strict))
    captures = captures.where(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    decoded = captures.mapInArrow(_decode_payloads, from_arrow_schema(_DECODED))
    decoded = settle(
        decoded.withColumn("payload_bytes", length("payload").cast("bigint"))
    )

    is_revisit = col("record_type").eqNullSafe("revisit")
    page_cols = ["file", "page_id", "url", "record_type"]
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    responses = decoded.where(~is_revisit)
    valid = responses.where("problem IS NULL").dropDuplicates(["record_id"])
    originals = valid.select(
        col("record_id").alias("referred_id"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = lookup_join(
        decoded.where(is_revisit).select(*page_cols, "referred_id"),
        originals,
        ["referred_id"],
        "left",
    )
    problem = when(col("payload_digest").isNull(), "no sound response")
    pages = responses.select(
        *page_cols,
        *payload_cols,
        lit(None).cast("bigint").alias("refers_to"),
        "problem",
    ).union(revisits.select(*page_cols, *payload_cols, "refers_to", problem))
    if strict and (
        corrupt_row := pages.where("problem IS NOT NULL")
        .select("file", "problem")
        .first()
    ):
        raise warc_format.MalformedRecordError(
            f"{corrupt_row.problem} in {corrupt_row.file}"
        )
    return pages


def read_records(spark: SparkSession, location: str, strict: bool = False) -> DataFrame:
    """Read every raw record from the archives under a directory, with its main header fields and its `block`.

    A `.warc.gz` file is streamed and may be any size. A read error is reported in `problem` as broken compression
    or, if `strict`, fails the task so that Spark retries it. An uncompressed `.warc` file is loaded in full, so
    it should be well below a task's memory limit.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        )
        return _batch_records(
            row
            for file, rows in files
            for row in _parse_archive_rows(file, map(itemgetter("piece"), rows))
        )

    def scan_files(file_format: str, pattern: str, **options: object) -> DataFrame:
        df = spark.read.load(
            location,
            file_format,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **options,
        )
        return df.withColumn("file", col("_metadata.file_path"))

    use_small_batches(spark)
    # Gzip files are not splittable, so all chunks of a file reach a single task, in order.
    streamed = scan_files(
        "text", "*.warc.gz", lineSep=_CUT.decode(), ignoreCorruptFiles=not strict
    )
    pieces = streamed.select("file", col("value").cast("binary").alias("piece"))
    pieces = pieces.union(scan_files("binaryFile", "*.warc").select("file", "content"))

    nonempty_files = (
        scan_files("binaryFile", "*.warc.gz").where("length > 0").select("file")
    )
    unreadable_files = nonempty_files.join(
        streamed.select("file").distinct(), "file", "left_anti"
    )
    records = pieces.mapInArrow(parse_batches, from_arrow_schema(_RECORDS))
    return union_by_name(
        [records, unreadable_files.withColumn("problem", lit(_BROKEN_COMPRESSION))]
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Concatenate the segments of each record, across files, in segment number order.

    The result takes the header fields of its first segment. It has a `problem` unless the numbers are contiguous from
    1 and the lengths sum to the total declared by the last segment. Identical segments are deduplicated.
    """
    origin_id = coalesce("origin_id", "record_id")
    grouped = (
        records.where("segment IS NOT NULL")
        .groupBy(origin_id)
        .agg(
            min_by(struct(*_HEAD), "segment").alias("head"),
            array_sort(collect_set(struct("segment", "block"))).alias("segments"),
            F.max("total_length").alias("total_length"),
        )
    )
    block = array_join(col("segments.block").cast("array<string>"), "").cast("binary")
    is_contiguous = col("segments.segment") == sequence(
        lit(1), size("segments").cast("bigint")
    )
    problem = when(~is_contiguous | col("total_length").isNull(), "missing segments")
    problem = problem.when(length("block") != col("total_length"), "wrong total length")
    reassembled = grouped.withColumn("block", block).select(
        "head.*", "block", problem.alias("problem")
    )
    return records.where("segment IS NULL").drop(*_SEGMENT).unionByName(reassembled)


def _build_page_records(
    config: ArchiveConfig,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    response_id: int | None,
) -> Iterator[bytes]:
    date = f"{config.date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    target_uri = _UNSAFE_IN_A_FIELD.sub(
        lambda match: quote(match[0]), url or "about:blank"
    )

    def make_record_id(page: int | None, segment: int = 1) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest.hex()}/{segment}').urn}>"

    def make_headers(record_type: str, segment: int = 1) -> dict[str, object]:
        record_id = make_record_id(page_id, segment)
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
        }

    capture = {
        "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if response_id not in (None, page_id):
        reference = {
            "WARC-Profile": _SAME_PAYLOAD,
            "WARC-Refers-To": make_record_id(response_id),
        }
        yield warc_format.serialize_record(
            make_headers("revisit") | capture | reference, warc_format.RESPONSE_HEAD
        )
        return

    message = warc_format.RESPONSE_HEAD + warc_format.encode_chunked(
        payload, config.chunk_bytes
    )
    first, *rest = warc_format.split_bytes(message, config.segment_bytes)
    yield warc_format.serialize_record(
        make_headers("response")
        | capture
        | {"WARC-Segment-Number": 1 if rest else None},
        first,
    )
    for segment_number, segment in enumerate(rest, 2):
        continuation = {
            "WARC-Segment-Origin-ID": make_record_id(page_id),
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(message) if segment_number > len(rest) else None
            ),
        }
        yield warc_format.serialize_record(
            make_headers("continuation", segment_number) | continuation, segment
        )


def _truncated_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the last byte (zero below 16 MiB), which the writer restores as the line separator."""
    member = zlib.compress(record, level, wbits=16 + zlib.MAX_WBITS)
    if member[-1]:
        raise ValueError("the fields of a record must not take megabytes")
    return member[:-1]


def _restore_separators(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the chunks of a compressed archive with their separators restored. Requires at least one chunk."""
    yield (piece := next(pieces))
    for piece in pieces:
        yield _CUT + piece
    if piece.endswith(_BEFORE_CUT):
        raise warc_format.MalformedRecordError(_BROKEN_COMPRESSION)


def _batch_records(records: Iterable[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("block", b""))
        if len(batch) == _RECORDS_PER_BATCH or batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, _RECORDS)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORDS)


def _parse_archive_rows(
    file: str, pieces: Iterator[bytes]
) -> Iterator[dict[str, object]]:
    try:
        for headers, block in warc_format.parse_records(
            _restore_separators(pieces) if file.endswith(".gz") else pieces
        ):
            yield {
                "file": file,
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "page_id": _parse_optional_int(headers.get("page-id")),
                "url": headers.get("warc-target-uri"),
                "referred_id": headers.get("warc-refers-to"),
                "stated_digest": headers.get("warc-payload-digest"),
                "origin_id": headers.get("warc-segment-origin-id"),
                "segment": _parse_optional_int(headers.get("warc-segment-number")),
                "total_length": _parse_optional_int(
                    headers.get("warc-segment-total-length")
                ),
                "block": block,
            }
    except warc_format.MalformedRecordError as error:
        yield {"file": file, "problem": str(error)}


def _parse_optional_int(value: str | None) -> int | None:
    if value is not None and not (
        re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
    ):
        raise warc_format.MalformedRecordError("a field is not a number")
    return value and int(value)


def _decode_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "block"):
        input_columns = (
            batch[name].to_pylist()
            for name in ("record_type", "block", "stated_digest", "problem")
        )
        decoded_columns = map(list, zip(*map(_extract_payload, *input_columns)))
        yield pa.record_batch(
            [*batch.select(list(_HEAD)).columns, *decoded_columns], schema=_DECODED
        )


def _extract_payload(
    record_type: str | None,
    block: bytes | None,
    stated_digest: str | None,
    problem: str | None,
) -> tuple[bytes | None, str | None, str | None]:
    """Extract and verify a record's payload, returning `(payload, digest, problem)`."""
    if problem or record_type != "response":
        return None, None, problem
    try:
        payload = warc_format.extract_http_payload(block)
    except warc_format.MalformedRecordError as error:
        return None, None, str(error)
    digest = warc_format.sha1_base32(payload)
    expected = re.fullmatch(r"SHA1:(\w{32})", (stated_digest or "").upper())
    return (
        (None, None, "wrong payload digest")
        if expected and expected[1] != digest
        else (payload, digest, None)
    )
