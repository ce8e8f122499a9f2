"""Tests for WARC reading, writing and recovery. Corrupt archives are intentional test data."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from tests.llm.support import generate_text, texts, with_extra_columns
from tests.support import assert_same_rows, data_dir
from tripflow.llm import queries, warc, warc_format
from tripflow.queries.inputs import read_table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def reference_page_index(rows, min_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = max(
            i
            for i, other_payload in payloads
            if other_payload == payload and i is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), digest, *type_and_reference


def make_records(count, packed=True):
    def make_record(record_id):
        fields = {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2024-01-01T00:00:00Z",
        }
        member = warc_format.build_gzip_member(
            fields, generate_text(record_id, 80).encode()
        )
        return member if packed else gzip.decompress(member)

    return [make_record(record_id) for record_id in range(count)]


def recover_entries(content, limit=10**6):
    entries = list(warc_format.scan_archive(pa.BufferReader(content), limit))
    byte_ranges = sorted(
        {(entry.offset, entry.offset + entry.length) for entry in entries}
    )
    assert all(
        a[1] == b[0] for a, b in pairwise([(0, 0), *byte_ranges, (len(content), 0)])
    )
    return entries


def summarise_entries(content, **options):
    entries = recover_entries(content, **options)
    return [entry.damage or int(entry.fields["warc-record-id"]) for entry in entries]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_pages_round_trip(spark, tmp_path, min_bytes, nothing_is_small):
    nested_record = gzip.decompress(make_records(1)[0]).decode()
    contents = [
        None,
        "",
        "é🙂\r\n\r\n",
        "é🙂\r\n\r\n",
        nested_record,
        generate_text(1, 200_000),
        "same",
        "same",
    ]
    rows = [
        (i, f"http://a.example/{i} é\r\nX: y", html) for i, html in enumerate(contents)
    ]
    rows += [(None, None, "same"), rows[2], rows[3]]
    pages = with_extra_columns(
        texts(spark, rows, PAGE_SCHEMA), "payload content page original"
    )
    warc.write_archives(pages, tmp_path / "out [1]", min_bytes)
    entries = warc.read_archives(spark, tmp_path / "out [1]")
    index = warc.build_page_index(entries).collect()
    assert_same_rows([row[:5] for row in index], reference_page_index(rows, min_bytes))
    for entry in entries.filter(
        "record_type = 'response' AND page_id IS NOT NULL"
    ).collect():
        assert entry.payload == (contents[entry.page_id] or "").encode()
        assert (
            entry.target_uri == f"http://a.example/{entry.page_id}%20%C3%A9%0D%0AX:%20y"
        )
    assert warc.quarantined_gaps(entries).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, tmp_path / "out [1]")


def test_quarantines_corrupt_response_and_reads_remaining_records(spark, tmp_path):
    rows = [(i, "http://a.example/", generate_text(i % 4, 100)) for i in range(6)]
    warc.write_archives(texts(spark, rows, PAGE_SCHEMA).coalesce(1), tmp_path / "out")
    (archive_path,) = (tmp_path / "out").iterdir()
    target_entry = warc.read_archives(spark, archive_path).filter("page_id = 4").first()
    content = bytearray(archive_path.read_bytes())
    content[target_entry.offset + target_entry.length // 2] ^= 0xFF
    archive_path.write_bytes(content)
    entries = warc.read_archives(spark, archive_path)
    expected_gap = (
        f"file:{archive_path}",
        target_entry.offset,
        target_entry.length,
        None,
        None,
        "bad_gzip",
    )
    assert warc.quarantined_gaps(entries).collect() == [expected_gap]
    index = warc.build_page_index(entries).select("page_id", "record_type", "refers_to")
    responses = [(i, "response", None) for i in (2, 3, 5)]
    assert_same_rows(index, [(0, "revisit", None), (1, "revisit", 5), *responses])


@pytest.mark.parametrize("packed", [True, False])
def test_recovers_all_intact_records_after_random_corruption(packed, monkeypatch):
    monkeypatch.setattr(warc_format, "READ_BYTES", 700)
    monkeypatch.setattr(warc_format, "STEP_BYTES", 64)
    records = make_records(8, packed)
    rng = random.Random(0)
    archive = b"".join(records)
    offsets = [0, *accumulate(map(len, records))]
    original_blocks = {entry.block for entry in recover_entries(archive)}
    for _ in range(300):
        start = rng.randrange(len(archive))
        end = start + rng.choice([0, 1, 30, 900])
        replacement = rng.choice(
            [b"", b"\x1f\x8b\x08", b"WARC/1.1\r\n", rng.randbytes(200)]
        )
        entries = recover_entries(archive[:start] + replacement + archive[end:])
        recovered_ids = {
            entry.fields["warc-record-id"] for entry in entries if not entry.damage
        }
        intact_ids = {
            str(n)
            for n, (a, b) in enumerate(pairwise(offsets))
            if b <= start or a >= end
        }
        assert intact_ids <= recovered_ids
        assert {entry.block for entry in entries if not entry.damage} <= original_blocks


@pytest.mark.parametrize(
    ("damage", "change"),
    [
        ("no_version_line", lambda record: record[1:]),
        ("bad_header", lambda record: record.replace(b"WARC-Date", b"WARC-Dote")),
        ("bad_header", lambda record: record[:30]),
        ("wrong_length", lambda record: record[:-20]),
        ("truncated", lambda record: record.replace(b"Length: ", b"Length: 99")),
        ("wrong_digest", lambda record: record[:-9] + b"#" + record[-8:]),
    ],
)
def test_reports_reason_for_each_validation_failure(damage, change):
    first, second, third = make_records(3, packed=False)
    content = first + change(second) + third
    assert (
        summarise_entries(content)
        == summarise_entries(gzip.compress(content))
        == [0, damage, 2]
    )


def test_handles_truncated_oversized_non_warc_and_mixed_compression_members():
    first, second, third = make_records(3)
    assert summarise_entries(first + second[:-3]) == [0, "truncated"]
    assert summarise_entries(first + gzip.compress(b"no record") + third) == [
        0,
        "no_version_line",
        2,
    ]
    assert summarise_entries(gzip.compress(bytes(10**7)) + first) == ["too_large", 0]
    assert summarise_entries(first + gzip.decompress(second) + third) == [0, 1, 2]
    assert summarise_entries(b"") == []


@pytest.mark.parametrize("read_bytes", [100, 700, 10**6])
def test_size_limit_applies_per_record_in_single_gzip_stream(read_bytes, monkeypatch):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    monkeypatch.setattr(warc_format, "STEP_BYTES", 64)
    records = make_records(60, packed=False)
    assert (
        summarise_entries(gzip.compress(b"".join(records)) * 2, limit=2000)
        == [*range(60)] * 2
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": 20,
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    records[20] = gzip.decompress(warc_format.build_gzip_member(fields, bytes(2001)))
    records[40] = records[40][:-20]
    expected = [*range(20), "too_large", *range(21, 40), "wrong_length", *range(41, 60)]
    content = b"".join(records)
    assert summarise_entries(gzip.compress(content), limit=2000) == expected
    gzip_entries = recover_entries(gzip.compress(content), limit=2000)
    uncompressed_entries = [
        (e.offset, e.length, e.block) for e in recover_entries(content, limit=2000)
    ]
    assert [
        (e.inner_offset, e.inner_length, e.block) for e in gzip_entries
    ] == uncompressed_entries


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.write_archives(texts(spark, [], PAGE_SCHEMA), tmp_path / "out")
    assert warc.build_page_index(warc.read_archives(spark, tmp_path / "out")).isEmpty()


def test_archived_pages_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    expected = reference_page_index(read_table(spark, folder, "pages").collect())
    assert_same_rows(queries.archived_pages(spark, folder), expected)
