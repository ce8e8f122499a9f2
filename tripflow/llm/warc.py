"""Write web pages to WARC archives and read archives back, tolerating corruption.

Tasks stream the files through PyArrow, so the folder must be accessible to PyArrow.
"""

from __future__ import annotations

import posixpath
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.llm.text import slice_batches
from tripflow.llm.warc_format import Entry, build_gzip_member, scan_archive, sha1_base32
from tripflow.scratch import (
    broadcast_if_small,
    join_on_skewed_key,
    saved,
    scratch_tables,
)
from tripflow.sources.listing import list_files
from tripflow.sources.tasks import resolve_arrow_path
from tripflow.storage import AnyPath, Location, staging_under

ENTRY_SCHEMA = """
    archive string, offset bigint, length bigint, inner_offset bigint, inner_length bigint,
    damage string, record_type string, record_id string, refers_to_id string, target_uri string,
    page_id bigint, payload_digest string, payload_bytes bigint, payload binary,
    fields map<string, string>
"""
BATCH_BYTES = 8 * 1024 * 1024
# Estimated per-entry overhead in a batch, excluding the content block.
ENTRY_BYTES = 2048

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: AnyPath,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a response and the others as revisits that refer to it. Each task
    writes one archive under a deterministic name, so a retry overwrites it. The folder is
    published only once all archives are complete.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and characters not
    allowed in a URL are percent-encoded. Null ids sort lowest, and the largest URL breaks ties.
    Duplicate rows are all written, as identical records. Other columns are ignored, and empty
    input produces an empty folder.
    """
    spark = pages.sparkSession
    target = Location.of(spark, folder)
    if target.exists():
        raise FileExistsError(target.uri)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        F.struct(F.col("page_id").alias("id"), F.col("url").alias("url")).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with scratch_tables(spark) as checkpoint, staging_under(target.parent) as staging:
        groups = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = groups.agg(F.max("page").alias("original"), F.count("*").alias("n"))
        duplicates = checkpoint(originals.where(F.col("n") > 1).drop("n"))
        staging_dir = staging.folder / target.name
        staging_dir.make_folder()
        write = partial(_write_archive, folder=staging_dir.uri, date=warc_date)
        records = join_on_skewed_key(hashed_df, duplicates, "content", "left").drop(
            "content"
        )
        records.mapInArrow(write, "records bigint").write.format("noop").mode(
            "overwrite"
        ).save()
        staging_dir.move_to(target)


def read_archives(
    spark: SparkSession, path: AnyPath, max_record_bytes: int = 256 * 1024 * 1024
) -> DataFrame:
    """Read all records and gaps from an archive, or from all archives under a folder.

    A record is returned only if it passes all checks: gzip CRC, version line, required fields,
    content length and block digest. After a failure, the reader resumes at the next valid member
    or version line. The skipped bytes become one gap row whose ``damage`` names the failed check.
    Records larger than ``max_record_bytes`` are also gaps; gzip members have no size limit.

    ``payload_digest`` is the base32 SHA-1 of the payload, or the declared digest for a revisit.
    Missing fields are null. An empty file or folder returns no rows.
    """
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    read = partial(
        _read_archives, schema=to_arrow_schema(schema), limit=max_record_bytes
    )
    return list_files(spark, [Location.of(spark, path)]).mapInArrow(read, schema)


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that ``read_archives`` skipped, with the reason for each."""
    gaps = entries.where(F.col("damage").isNotNull())
    return gaps.select(
        "archive", "offset", "length", "inner_offset", "inner_length", "damage"
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Build an index of the storage location and payload metadata of each response and revisit.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the payload size and page id of the
    referenced response. Both are null if that response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    captures = entries.where(F.col("record_type").isin("response", "revisit"))
    captures = saved(captures.drop("payload", "fields"))
    referenced_ids = captures.where(is_revisit).select("refers_to_id").distinct()
    responses = saved(
        captures.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
        .join(referenced_ids, "refers_to_id", "left_semi")
    )
    revisits = captures.where(is_revisit).drop("payload_bytes")
    revisits = revisits.join(broadcast_if_small(responses), "refers_to_id", "left")
    index = captures.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
    content_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*content_cols, "target_uri", "archive", "offset", "length")


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in slice_batches(batches))
    if (first_row := next(rows, None)) is None:
        return
    fs, path = resolve_arrow_path(
        f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    )
    temp_path = f"{posixpath.dirname(path)}/.draft_{uuid.uuid4().hex}"
    record_count = 0
    with fs.open_output_stream(temp_path, None, BATCH_BYTES) as archive:
        for row in chain([first_row], rows):
            archive.write(_build_record(**row, date=date))
            record_count += 1
    fs.move(temp_path, path)
    yield pa.record_batch({"records": [record_count]})


def _build_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    digest = sha1_base32(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    is_revisit = original not in (None, page)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        fields["Page-ID"] = page["id"]
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, digest)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    return build_gzip_member(
        fields, http_header if is_revisit else http_header + payload
    )


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    name = f"{page['id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _read_archives(
    listing: Iterable[pa.RecordBatch], schema: pa.Schema, limit: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in listing):
        fs, fs_path = resolve_arrow_path(path)
        with fs.open_input_file(fs_path) as archive:
            for entry in scan_archive(archive, limit):
                rows.append(_entry_to_row(path, entry))
                buffered_bytes += len(entry.block) + ENTRY_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _entry_to_row(path: str, entry: Entry) -> dict:
    row = {"archive": path, **vars(entry)}
    if entry.damage:
        return row
    fields, payload = entry.fields, entry.payload
    header_digest = (
        fields.get("warc-payload-digest", "").rpartition(":")[2].upper() or None
    )
    return row | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "payload_digest": (
            header_digest if fields["warc-type"] == "revisit" else sha1_base32(payload)
        ),
        "payload_bytes": len(payload),
        "payload": payload,
    }


def _parse_long(text: str) -> int | None:
    is_long = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_long else None
