"""Web archives: WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder containing `bundles/*.warc.zst` and a Parquet table `index`. Tasks read and write bundles through
Arrow filesystems, so the folder must be on storage shared by all executors. Spark commits the index last. It references
only bundles from successful tasks, and readers ignore all others.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    substring_index,
    translate,
    when,
    xxhash64,
)

from authrisk.llm.documents import bind
from authrisk.llm.seekable import SeekableFile, compress_frame, build_seek_table
from authrisk.operators.skew import salted_join
from authrisk.runtime import is_small, materialize_to_parquet
from authrisk.sources.folder import AppendOnlyFolder

NO_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BLANK_LINE = b"\r\n\r\n"
_PAYLOAD_KEY = ("payload_digest", "payload_bytes", "checksum")
_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORD_PARTS_SCHEMA = "head binary, http binary, payload binary"


@dataclass(frozen=True)
class ArchiveLayout:
    """Size and compression settings. Records are never split, so a frame can exceed its target size.

    Attributes:
        frame_bytes: Uncompressed size at which a frame is closed. Fetching a record decompresses one frame.
        bundle_bytes: Compressed size at which a bundle is closed.
        level: The Zstandard compression level.
    """

    frame_bytes: int = 2**20
    bundle_bytes: int = 2**27
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    captured: datetime,
    min_revisit_bytes: int = 0,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a new archive with one record for each row of `page_id`, `url` and `html`.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest `page_id` becomes a response record, and the others become revisit records
    that reference it and contain only HTTP headers.

    Null ids sort lowest. A null URL is written as `about:invalid`, and line breaks in URLs are percent-encoded. Rows
    with the same id and HTML each produce the same record. Other columns are ignored. Empty input produces an empty
    archive.
    """
    archive = AppendOnlyFolder(pages.sparkSession, folder)
    archive.make("bundles")
    bundles_uri = f"{archive.uri()}/bundles"

    def write_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(batches, layout.frame_bytes)
        for first_frame in frames:
            yield _write_bundle(bundles_uri, chain([first_frame], frames), layout)

    records = _build_records(
        _with_revisit_references(pages, min_revisit_bytes), captured
    )
    records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
        f"{archive.path}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: `record_id`, `page_id`, `bundle`, `frame`, and the `offset` and `length` within that frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse every record from the bundles. A corrupt frame or seek table fails the job.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to` (a revisit's original page), `payload`
    (null for a revisit), and `payload_bytes` and `payload_digest` of the full payload. For a response, the last two are
    computed from the bytes that were read.
    """
    bundles_uri = f"{AppendOnlyFolder(spark, folder).uri()}/bundles"

    def read_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(
            batch["bundle"].to_pylist() for batch in batches
        ):
            filesystem, path = _resolve_bundle_path(bundles_uri, name)
            with filesystem.open_input_file(path) as file:
                bundle = SeekableFile.of(file)
                yield from (
                    _split_records(bundle.frame(frame_index))
                    for frame_index in range(len(bundle))
                )

    bundle_names = materialize_to_parquet(
        read_index(spark, folder).select("bundle").distinct()
    )
    return _parse_records(
        bundle_names.repartition(max(bundle_names.count(), 1)).mapInArrow(
            read_bundles, _RECORD_PARTS_SCHEMA
        )
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Return the `read_archive` rows whose `record_id` is in `record_ids`, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    bundles_uri = f"{AppendOnlyFolder(spark, folder).uri()}/bundles"

    def read_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for name, bundle_entries in groupby(entries, itemgetter("bundle")):
            filesystem, path = _resolve_bundle_path(bundles_uri, name)
            with filesystem.open_input_file(path) as file:
                bundle = SeekableFile.of(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = memoryview(bundle.frame(frame_index))
                    yield _split_records(
                        b"".join(
                            frame[entry["offset"] :][: entry["length"]]
                            for entry in frame_entries
                        )
                    )

    entries = read_index(spark, folder).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    entries_by_frame = entries.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return _parse_records(
        entries_by_frame.mapInArrow(read_frames, _RECORD_PARTS_SCHEMA)
    )


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 digest of `content` in uppercase base32, the format used by web archives."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
        return translate(concat(*chunks), _SPARK_DIGITS, _BASE32_DIGITS)

    return bind(sha1(content), hex_to_base32)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with their payload columns and, for revisits, the original page id in `refers_to`."""
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        base32_sha1(payload).alias("payload_digest"),
        length(payload).alias("payload_bytes"),
        xxhash64(payload).alias("checksum"),
    )
    groups = payloads.groupBy(*_PAYLOAD_KEY).agg(
        F.max("page_id").alias("original"), count("*").alias("count")
    )
    duplicates = materialize_to_parquet(
        groups.where((col("count") > 1) & (col("payload_bytes") >= min_revisit_bytes))
    )
    if is_small(duplicates):
        joined = payloads.join(broadcast(duplicates), list(_PAYLOAD_KEY), "left")
    else:
        joined = salted_join(
            payloads,
            duplicates,
            _PAYLOAD_KEY,
            by=xxhash64("page_id"),
            how="left",
            sizes=duplicates,
        )
    return joined.withColumn("refers_to", nullif("original", "page_id"))


def _build_records(pages: DataFrame, captured: datetime) -> DataFrame:
    """Return the `record_id`, `page_id` and serialized WARC `record` for each page."""

    def build_record_id(page_id_column: str) -> Column:
        hex_digest = md5(concat_ws(" ", page_id_column, "payload_digest"))
        return regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        )

    def build_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
        return concat(
            concat_ws("\r\n", lit(first_line), *lines).cast("binary"), lit(_BLANK_LINE)
        )

    is_revisit = isnotnull("refers_to")
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("payload_bytes"),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit(NO_URL)),
        "WARC-Payload-Digest": concat(lit("sha1:"), "payload_digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("refers_to")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("refers_to"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    record = concat(
        build_header("WARC/1.1", warc_fields), http_header, body, lit(_BLANK_LINE)
    )
    return pages.select(
        build_record_id("page_id").alias("record_id"), "page_id", record.alias("record")
    )


def _build_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's uncompressed content and the index entries for its records."""
    content, entries = bytearray(), []
    for batch in batches:
        for id_fields, record in zip(
            batch.select(["record_id", "page_id"]).to_pylist(), batch["record"]
        ):
            entries.append(
                id_fields | {"offset": len(content), "length": record.as_buffer().size}
            )
            content += record.as_buffer()
            if len(content) >= frame_bytes:
                yield content, entries
                content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundle(
    bundles_uri: str,
    frames: Iterator[tuple[bytearray, list[dict]]],
    layout: ArchiveLayout,
) -> pa.RecordBatch:
    """Write frames until the bundle is full and return its index entries. Each task attempt writes its own files."""
    name = f"{uuid.uuid4().hex}.warc.zst"
    filesystem, path = _resolve_bundle_path(bundles_uri, name)
    frame_sizes, index_entries = [], []
    with filesystem.open_output_stream(path, compression=None) as file:
        for frame_index, (content, entries) in enumerate(frames):
            frame_sizes.append(
                (file.write(compress_frame(content, layout.level)), len(content))
            )
            index_entries += [
                entry | {"bundle": name, "frame": frame_index} for entry in entries
            ]
            if file.tell() >= layout.bundle_bytes:
                break
        file.write(build_seek_table(frame_sizes))
    position_fields = dict.fromkeys(["frame", "offset", "length"], pa.int64())
    schema = pa.schema(
        {
            "record_id": pa.string(),
            "page_id": pa.int64(),
            "bundle": pa.string(),
            **position_fields,
        }
    )
    return pa.RecordBatch.from_pylist(index_entries, schema)


def _resolve_bundle_path(bundles_uri: str, name: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{bundles_uri}/{name}"))


def _split_records(content: bytes) -> pa.RecordBatch:
    """Split concatenated records by Content-Length, returning the WARC header, HTTP header and payload of each."""
    records, start = [], 0
    while start < len(content):
        http_start = content.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        end = http_start + int(
            re.search(rb"\r\nContent-Length: (\d+)", content[start:http_start])[1]
        )
        body_start = content.index(_BLANK_LINE, http_start, end) + len(_BLANK_LINE)
        records.append(
            {
                "head": content[start:http_start],
                "http": content[http_start:body_start],
                "payload": content[body_start:end],
            }
        )
        start = end + len(_BLANK_LINE)
    return pa.RecordBatch.from_pylist(records)


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(name: str, header_column: str = "head") -> Column:
        return regexp_extract(
            col(header_column).cast("string"), rf"\r\n{name}: ([^\r]*)", 1
        )

    is_response = extract_field("WARC-Type") == "response"
    size = when(is_response, length("payload")).otherwise(
        extract_field("Content-Length", "http").cast("long")
    )
    header_digest = substring_index(extract_field("WARC-Payload-Digest"), ":", -1)
    return records.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        nullif(extract_field("WARC-Target-URI"), lit(NO_URL)).alias("url"),
        extract_field("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        when(is_response, col("payload")).alias("payload"),
        size.alias("payload_bytes"),
        when(is_response, base32_sha1(col("payload")))
        .otherwise(header_digest)
        .alias("payload_digest"),
    )
