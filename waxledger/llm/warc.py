"""Read and write indexed WARC archives, with random access to records instead of file scans.

An archive is a folder with ``warc/*.warc.gz`` and a Parquet table ``index``. The index is committed
by Spark and references only completed files, so orphan files from failed tasks are never read.
Tasks open the files through ``pyarrow.fs``, which must support the folder's URI scheme.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import batched, chain
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from waxledger.llm.batches import text_chunk_slices
from waxledger.llm.corpus import null_to_empty
from waxledger.llm.warc_records import RESPONSE, Record
from waxledger.operators.frames import total
from waxledger.operators.skew import join_skewed
from waxledger.runtime import files
from waxledger.runtime.scratch import materialize, scratch_scope

_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {**_FIELDS, "file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema({**_FIELDS, "payload": pa.binary()})
_INDEX_ROWS_PER_BATCH = 4096


class RecordLocation(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per page to a new archive at ``folder``, with the HTML as UTF-8 payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id is written
    as the response and the others as revisits of it. Null HTML becomes an empty payload, and
    payloads are never truncated. URLs are percent-encoded in the record, and a null or empty URL
    reads back as null. A page with a null id is always a response, duplicate rows are each written,
    and empty input produces an empty index.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    payloads = pages.select(
        col(id_col).cast("bigint").alias("page_id"),
        col(url_col).alias("url"),
        null_to_empty(html_col).cast("binary").alias("body"),
    ).withColumn("content", unhex(sha2("body", 256)))
    write_partition = partial(
        _write_files, folder=folder, date=f"{date:%FT%TZ}", file_bytes=file_bytes
    )
    with scratch_scope(spark):
        revisits = _find_revisits(payloads.where(F.length("body") >= min_revisit_bytes))
        records = payloads.join(revisits, ["page_id", "content"], "left").drop(
            "content"
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's page id, URL, type, payload size and digest, file, offset and length."""
    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )
    return index.withColumn(
        "file", concat(lit(f"{files.qualify_path(spark, folder)}/"), "file")
    )


def read_records(
    selected: DataFrame,
    *,
    max_gap: int = 256 << 10,
    max_read: int = 4 << 20,
    task_bytes: int = 32 << 20,
) -> DataFrame:
    """Fetch the records referenced by the ``selected`` index rows, one output row per input row.

    All columns are parsed from the WARC files: the index's page metadata columns, plus ``payload``,
    which is null for a revisit. Records at most ``max_gap`` bytes apart are fetched in one read.
    """
    locations = selected.select(*RecordLocation._fields)
    (total_bytes,) = locations.agg(total("length")).first()
    parallelism = selected.sparkSession.sparkContext.defaultParallelism
    read_partition = partial(_read_locations, max_gap=max_gap, max_read=max_read)
    return (
        locations.repartitionByRange(
            max(math.ceil(total_bytes / task_bytes), parallelism), "file", "offset"
        )
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_pages(selected: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``(page_id, url, payload)`` for the selected rows of ``index``, resolving revisits.

    Each response is fetched once, however many selected revisits refer to it and whether or not it
    is selected itself. The URL comes from the index, so it keeps its original form. Duplicate rows
    and pages with a null id are preserved, and empty input produces an empty result.
    """
    response_key = struct(
        coalesce("refers_to", "page_id").alias("id"), "payload_digest"
    )
    requested = selected.select("page_id", "url", response_key.alias("response"))
    locations = (
        index.where(col("record_type") == RESPONSE)
        .withColumn("response", response_key)
        .join(requested.select("response").distinct(), "response", "left_semi")
        .groupBy("response")
        .agg(F.min(struct(*RecordLocation._fields)).alias("place"))
    )
    records = read_records(materialize(locations.select("place.*")))
    # Materialize the payloads, or Spark estimates their size from the much smaller location rows.
    payloads = materialize(records.select(response_key.alias("response"), "payload"))
    return join_skewed(requested, payloads, "response").drop("response")


def coalesce_reads(
    locations: Iterable[RecordLocation], max_gap: int, max_read: int
) -> Iterator[list[RecordLocation]]:
    """Group sorted record locations so that each group can be fetched in one range read."""
    group: list[RecordLocation] = []
    for location in locations:
        if group and (
            location.file != group[0].file
            or location.offset - group[-1].end > max_gap
            or location.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return ``(page_id, content, refers_to)`` for pages that duplicate a page with a lower id."""
    content_hashes = materialize(payloads.select("page_id", "content"))
    duplicate_hashes = materialize(
        content_hashes.groupBy("content")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where("refers_to < last")
        .drop("last")
    )
    revisits = join_skewed(content_hashes, duplicate_hashes, "content").where(
        "page_id != refers_to"
    )
    return materialize(revisits.distinct())


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    records = (
        Record.of(**page)
        for batch in batches
        for chunk_slice in text_chunk_slices(batch["body"])
        for page in batch[chunk_slice].to_pylist()
    )

    def write_and_index_records() -> Iterator[dict]:
        for first_record in records:
            file, offset = f"warc/{uuid4().hex}.warc.gz", 0
            fs.create_dir(f"{root}/warc")
            with fs.open_output_stream(f"{root}/{file}.open", None, 1 << 20) as stream:
                for record in chain([first_record], records):
                    length = stream.write(record.serialize(folder, date))
                    entry = {name: getattr(record, name) for name in _FIELDS}
                    yield entry | RecordLocation(file, offset, length)._asdict()
                    offset += length
                    if offset >= file_bytes:
                        break
            fs.move(f"{root}/{file}.open", f"{root}/{file}")

    for rows in batched(write_and_index_records(), _INDEX_ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _read_locations(
    batches: Iterator[pa.RecordBatch], max_gap: int, max_read: int
) -> Iterator[pa.RecordBatch]:
    locations = (
        RecordLocation(**row) for batch in batches for row in batch.to_pylist()
    )
    for group in coalesce_reads(locations, max_gap, max_read):
        fs, path = _resolve_filesystem(group[0].file)
        start = group[0].offset
        with fs.open_input_file(path) as file:
            data = memoryview(file.read_at(group[-1].end - start, start))
        records = (
            Record.parse(data[loc.offset - start : loc.end - start]) for loc in group
        )
        yield pa.RecordBatch.from_pylist(list(map(vars, records)), _RECORD_SCHEMA)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and a path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
