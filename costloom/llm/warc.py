"""Write web pages to WARC archives and read them back, reassembling segmented records.

A long record may be split into a first segment and `continuation` records, possibly across files. The reader
groups segments by origin record id, sorts them by segment number, validates their total length, and strips the
HTTP framing from the concatenated block. Unsegmented records are never shuffled.

All I/O goes through Spark's built-in readers and writers, so archives can be on any Hadoop file system and a
retried task leaves no partial files behind.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from costloom import files
from costloom.llm.texts import iter_text_slices
from costloom.llm.warc_format import (
    CORRUPTION_ERRORS,
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from costloom.operators.lookup import Lookup

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 4 << 20
_BUNDLES_PER_ARCHIVE = 64
_MAX_CONCURRENT_RENAMES = 16

# Maps column names to WARC headers. Page-ID is a custom header added by this library.
_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(["path", *_HEADERS, "problem"], pa.string()), "block": pa.binary()}
)
_PAYLOAD_SCHEMA = pa.schema(
    {"payload": pa.binary(), "payload_digest": pa.string(), "problem": pa.string()}
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    dedup_from_bytes: int = 0,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 1 << 14,
    archive_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write `pages` (page_id, url, html) to a new directory of `.warc.gz` files, compressing each record separately.

    Identical payloads of at least `dedup_from_bytes` are deduplicated: the page with the largest (id, url) becomes
    the response record and the others become revisit records. A null html is written as empty, a null url as
    `about:blank`, and a null id is omitted from the headers. Duplicate rows produce one capture, and other columns
    are ignored. Blocks are split into segments of `segment_bytes`. Each task targets `archive_bytes` per archive,
    and exceeds it only when a compressed record is larger than 1/64 of that size.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    layout = {"date": date, "segment_bytes": segment_bytes, "chunk_bytes": chunk_bytes}
    pack = partial(
        _pack_captures, lot_bytes=archive_bytes // _BUNDLES_PER_ARCHIVE, **layout
    )
    bundles = _plan_captures(pages, dedup_from_bytes).mapInArrow(pack, "lot binary")
    writer = bundles.select(F.col("lot").cast("string")).write
    writer.option("maxRecordsPerFile", _BUNDLES_PER_ARCHIVE).text(
        output_dir, "none", lineSep="\0"
    )

    def rename_part_file(path: str) -> None:
        files.move(pages.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_part_file,
                files.glob_paths(pages.sparkSession, f"{output_dir}/part-*.txt"),
            )
        )


def _plan_captures(pages: DataFrame, dedup_from_bytes: int) -> DataFrame:
    """Return each `page` with its `sha1` and either its `payload` or, for a revisit, the `original` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.struct(
            "page_id",
            F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        ).alias("page"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    is_large = F.length("payload") >= dedup_from_bytes
    captures = captures.withColumn(
        "group",
        F.struct("content", F.when(~is_large, F.col("page")).alias("only_page")),
    )
    groups = captures.groupBy("group").agg(
        F.max("page").alias("original"), F.count("*").alias("count")
    )
    originals = Lookup(groups.where(F.col("count") > 1).drop("count"), ["group"])
    joined = originals.attach(captures, spread_by="page")

    is_revisit = F.coalesce(F.col("original") != F.col("page"), F.lit(False))
    columns = [
        "page",
        "content",
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    ]
    unique_captures = joined.where(F.isnull("original")).select(columns)
    duplicate_captures = (
        joined.where(F.isnotnull("original")).select(columns).distinct()
    )
    return (
        unique_captures
        if originals.is_empty
        else unique_captures.union(duplicate_captures)
    )


def _pack_captures(
    batches: Iterable[pa.RecordBatch], lot_bytes: int, **layout
) -> Iterator[pa.RecordBatch]:
    """Group gzip members into similarly sized bundles, since the text writer limits files by rows, not bytes.

    Each bundle's trailing zero byte is dropped. The writer restores it as the line separator.
    """
    for bundle in _bundle_members(_iter_gzip_members(batches, **layout), lot_bytes):
        yield pa.record_batch({"lot": pa.array([bundle[:-1]], pa.binary())})


def _bundle_members(members: Iterable[bytes], lot_bytes: int) -> Iterator[bytearray]:
    bundle = bytearray()
    for member in members:
        if bundle and len(bundle) + len(member) > lot_bytes:
            yield bundle
            bundle = bytearray()
        bundle += member
    if bundle:
        yield bundle


def _iter_gzip_members(batches: Iterable[pa.RecordBatch], **layout) -> Iterator[bytes]:
    """Yield each record compressed separately, ensuring that the output ends in a zero byte."""
    for batch in batches:
        start = 0
        for payload_slice in iter_text_slices(batch["payload"]):
            captures, start = batch.slice(
                start, len(payload_slice)
            ).to_pylist(), start + len(payload_slice)
            for record in chain.from_iterable(
                _serialize_capture(capture, **layout) for capture in captures
            ):
                member = gzip.compress(record, 4, mtime=0)
                # A member ends with its uncompressed size. At 16 MiB or more, append an empty member to end in zero.
                yield member + gzip.compress(b"", mtime=0) if member[-1] else member


def _serialize_capture(
    capture: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    def make_record_id(page: dict, segment_number: int = 1) -> str:
        name = f"{page['page_id']} {capture['content'].hex()} {segment_number} {page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page = capture["page"]
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": (origin_id := make_record_id(page)),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['sha1']).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["original"]:
        refers_to = make_record_id(capture["original"])
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": refers_to,
        }
        yield serialize_record(headers, _HTTP_HEAD)
        return
    block = _HTTP_HEAD + encode_chunked(capture["payload"], chunk_bytes)
    starts = range(0, len(block), segment_bytes)
    for segment_number, start in enumerate(starts, start=1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(page, segment_number),
                **common_headers,
            }
            headers["WARC-Segment-Origin-ID"] = origin_id
        if len(starts) > 1:
            headers["WARC-Segment-Number"] = segment_number
            headers["WARC-Segment-Total-Length"] = (
                len(block) if segment_number == len(starts) else None
            )
        yield serialize_record(headers, block[start : start + segment_bytes])


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files (at most 2 GB each) under `input_dir` into one row per logical record.

    Each row has the record's headers, plus its `payload` and computed `payload_digest`, both null for a revisit.
    Corrupt data never fails the job. It produces a row with no payload whose `problem` is unreadable_archive
    (records before the corruption are kept), missing_segments, conflicting_segments, wrong_total_length,
    broken_http or wrong_digest. Identical copies of a segment are deduplicated.
    """
    archives = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    parsed = archives.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    # The plan branches into segmented and unsegmented records here, so materialize to parse each archive only once.
    records = files.materialize(parsed)
    numeric_columns = {
        name: F.col(name).try_cast("long")
        for name in ("page_id", "segment_number", "total_length")
    }
    reassembled = reassemble_segments(
        records.withColumns(
            {
                **numeric_columns,
                "captured_at": F.col("captured_at").try_cast("timestamp"),
            }
        )
    )

    @F.arrow_udf(from_arrow_schema(_PAYLOAD_SCHEMA))
    def decode(
        blocks: pa.Array, content_types: pa.Array, stated_digests: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (blocks, content_types, stated_digests)
        )
        return pa.array(
            map(_decode_block, *columns), pa.struct(_PAYLOAD_SCHEMA), size=len(blocks)
        )

    has_payload = F.isnull("problem") & ~F.col("record_type").eqNullSafe("revisit")
    decoded = reassembled.withColumn(
        "block",
        decode(F.when(has_payload, F.col("block")), "content_type", "stated_digest"),
    )
    decoded = decoded.withColumn("problem", F.coalesce("problem", "block.problem"))
    return decoded.select("*", "block.payload", "block.payload_digest").drop("block")


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Merge each record's segments into one row with the first segment's headers. Each group holds only one record."""
    segment_headers = ("origin_id", "segment_number", "total_length")
    unsegmented = records.where(F.isnull("segment_number")).drop(*segment_headers)
    headers = F.struct(
        *[
            name
            for name in unsegmented.columns
            if name not in ("record_id", "problem", "block")
        ]
    )
    segments = records.where(F.isnotnull("segment_number"))
    groups = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.min_by(headers, "segment_number").alias("first"),
        F.max("total_length").alias("total_length"),
        F.array_distinct(
            F.sort_array(F.collect_list(F.struct("segment_number", "block")))
        ).alias("parts"),
    )
    groups = groups.withColumn(
        "block",
        F.concat_ws("", F.col("parts.block").cast("array<string>")).cast("binary"),
    )
    segment_numbers = F.col("parts.segment_number")
    has_gap = (
        F.isnull("total_length")
        | (segment_numbers[0] != 1)
        | (F.array_max(segment_numbers) > F.size(segment_numbers))
    )
    problem = (
        F.when(
            F.array_distinct(segment_numbers) != segment_numbers, "conflicting_segments"
        )
        .when(has_gap, "missing_segments")
        .when(F.length("block") != F.col("total_length"), "wrong_total_length")
    )
    return unsegmented.unionByName(
        groups.select("record_id", "first.*", problem.alias("problem"), "block")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Index the output of `read_warc` without payloads, filling in each revisit's payload metadata from its original.

    Adds `payload_bytes` and `refers_to`, the page id of the response that a revisit references. If that response
    is missing or corrupt, the revisit's `problem` is set to missing_original.
    """
    index = files.materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        index.where(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    referenced_records = index.where(F.isnotnull("payload_digest")).join(
        referenced_ids, "record_id", "left_semi"
    )
    metadata = F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "original"
    )
    originals = Lookup(
        referenced_records.groupBy(F.col("record_id").alias("refers_to_record")).agg(
            metadata
        ),
        ["refers_to_record"],
    )
    resolved_columns = {
        "refers_to": F.col("original.page_id"),
        "payload_bytes": F.coalesce("payload_bytes", "original.payload_bytes"),
        "payload_digest": F.coalesce("payload_digest", "original.payload_digest"),
        "problem": F.coalesce(
            "problem", F.when(is_revisit & F.isnull("original"), "missing_original")
        ),
    }
    return (
        originals.attach(index, only=is_revisit, spread_by="record_id")
        .withColumns(resolved_columns)
        .drop("original")
    )


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                for headers, block in parse_records(content.as_py()):
                    rows.append(
                        (path, *map(headers.get, _HEADERS.values()), None, block)
                    )
                    buffered_bytes += len(block) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, pa.struct(_RECORD_SCHEMA))
                        )
                        rows, buffered_bytes = [], 0
            except CORRUPTION_ERRORS:
                rows.append((path, *[None] * len(_HEADERS), "unreadable_archive", None))
    yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_RECORD_SCHEMA)))


def _decode_block(
    block: bytes | None, content_type: str | None, stated_digest: str | None
) -> dict:
    if block is None:
        return {}
    try:
        payload = (
            extract_http_payload(block)
            if (content_type or "").lower().startswith("application/http")
            else block
        )
    except ValueError:
        return {"problem": "broken_http"}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    algorithm, _, expected_digest = (stated_digest or "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return {"problem": "wrong_digest"}
    return {"payload": payload, "payload_digest": digest}
