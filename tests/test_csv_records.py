"""Tests for CSV record parsing and validation. All corrupt records are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, get_query_plan, write_gzip
from tripflow.functions.csv_fields import matches_schema
from tripflow.sources import csv_checks, tasks
from tripflow.sources.csv_inference import detect_layouts, infer_schemas
from tripflow.sources.csv_records import (
    UnreadableFileError,
    open_csv_files,
    read_records,
    with_fields,
)
from tripflow.sources.listing import uncompressed_sizes
from tripflow.storage import Location

HEADER = "VendorID,tpep_pickup_datetime,total_amount,remarks"
VALID_RECORDS = [
    "1,2024-02-29 23:59:59,.80,N/A",
    '"2.0","2024-03-10 02:30:00","-7","say ""hi"", ok"',
    '3,,"","two\n\n4,2024-01-01 00:00:00,1,lines\n"',
    '4,,,5" pipe\\',
    "5,2024-01-01 00:00:00",
    "6,",
]
INVALID_RECORDS = {
    "1,,,a,": ("too_many_fields", None),
    'x,,,"a,b",c': ("too_many_fields", None),
    HEADER: ("bad_value", "vendorid"),
    "1,2023-02-29 00:00:00,N/A": ("bad_value", "tpep_pickup_datetime"),
    '1,,"1,5","a\nb"': ("bad_value", "total_amount"),
    " 1": ("bad_value", "vendorid"),
    " ": ("bad_value", "vendorid"),
    '"1\n"': ("bad_value", "vendorid"),
    '1,,,"a"b': ("bad_quoting", None),
}


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that writes and opens CSV files, using each argument's index as its file ID."""

    def write_and_open(*contents):
        paths = (
            write_gzip(tmp_path / f"{n}.csv.gz", text)
            for n, text in enumerate(contents)
        )
        return open_csv_files(spark, dict(enumerate(paths)))

    return write_and_open


@pytest.fixture
def mixed_files(opened):
    records = [HEADER, *VALID_RECORDS, "", *INVALID_RECORDS]
    return opened("\n".join(records) + "\n", "\r\n".join(records), HEADER)


def as_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("overlong_text", [False, True])
def test_records_round_trip_unchanged(spark, opened, line_end, overlong_text):
    rng = random.Random(2)

    def make_random_record():
        sizes = rng.choices(range(6), k=rng.randint(1, 4))
        return as_record(
            "".join(rng.choices('a ,"\\\n\r\0é', k=size)) for size in sizes
        )

    written = [
        [make_random_record() for _ in range(rng.randint(0, 8))] for _ in range(150)
    ]
    files = opened(*(line_end.join(["a,b,c,d", *records]) for records in written))
    expected = [
        (file_id, record)
        for file_id, records in enumerate(written)
        for record in records
    ]
    assert_same_rows(read_records(spark, files, overlong_text), expected)


def test_reads_mixed_line_endings(spark, opened):
    files = opened("id,remarks\r\n" + '1,a\n\r\n2,"b\r"\r\n\n3\r\n' * 50)
    assert_same_rows(
        read_records(spark, files), [(0, "1,a"), (0, '2,"b\r"'), (0, "3")] * 50
    )


def test_records_with_any_number_of_extra_fields_are_counted_and_preserved(
    spark, opened
):
    records = [f'"a"{"," * count}' for count in (*range(1, 150), 30_000)]
    files = opened("\n".join(["remarks", *records]))
    assert_same_rows(
        csv_checks.check_budget(spark, files), [(0, len(records), len(records), True)]
    )
    expected = [(0, "too_many_fields", None, record) for record in records]
    assert_same_rows(csv_checks.bad_records(spark, files), expected)
    assert_same_rows(read_records(spark, files), [(0, record) for record in records])


def test_unreadable_file_does_not_affect_validation_of_other_files(
    spark, opened, tmp_path
):
    files = opened("id\n1", "\n".join(map(str, range(200_000))), "id\n" + "," * 2**21)
    truncated_path = tmp_path / "1.csv.gz"
    truncated_path.write_bytes(truncated_path.read_bytes()[:-2000])
    expected = [(0, 1, 0, True), (1, None, None, False), (2, None, None, False)]
    assert_same_rows(csv_checks.check_budget(spark, files), expected)


def test_unclosed_quote_reports_rest_of_file_as_one_bad_record(spark, opened):
    files = opened('id,remarks\n1,a\n2,"b\n3,c\n4,d')
    expected = [(0, "bad_quoting", None, '2,"b\n3,c\n4,d')]
    assert_same_rows(csv_checks.bad_records(spark, files), expected)


def test_fields_round_trip_across_read_buffers(spark, opened):
    rng = random.Random(5)

    def make_field():
        return "".join(rng.choices('ab ,"\\\n\r 🚕', k=rng.choice([0, 1, 3, 9])))

    rows = [(make_field(), make_field(), make_field()) for _ in range(2000)] + [
        ("long", '""a,\n' * 300_000, "")
    ]
    (file,) = opened("\r\n".join(["a,b,c", *map(as_record, rows)]))
    valid_df = with_fields(read_records(spark, [file])).filter(file.layout.is_good())
    expected = [tuple(field or None for field in row) for row in rows]
    assert_same_rows(valid_df.selectExpr(*file.layout.values()), expected)


def test_read_records_preserves_raw_text(spark, mixed_files):
    expected = [
        (file_id, record)
        for file_id in (0, 1)
        for record in (*VALID_RECORDS, *INVALID_RECORDS)
    ]
    assert_same_rows(read_records(spark, mixed_files), expected)


def test_valid_records_are_cast_to_declared_types(spark, mixed_files):
    layout = mixed_files[0].layout
    valid_df = with_fields(read_records(spark, mixed_files[:1])).filter(
        layout.is_good()
    )
    expected = [
        (1, at("2024-02-29 23:59:59"), 0.8, "N/A"),
        (2, at("2024-03-10 02:30"), -7.0, 'say "hi", ok'),
        (3, None, None, "two\n\n4,2024-01-01 00:00:00,1,lines\n"),
        (4, None, None, '5" pipe\\'),
        (5, at("2024-01-01"), None, None),
        (6, None, None, None),
    ]
    assert_same_rows(valid_df.selectExpr(*layout.values()), expected)


def test_bad_records_report_reason_and_first_invalid_column(spark, mixed_files):
    expected = [
        (file_id, *INVALID_RECORDS[record], record)
        for file_id in (0, 1)
        for record in INVALID_RECORDS
    ]
    assert_same_rows(csv_checks.bad_records(spark, mixed_files), expected)


@pytest.mark.parametrize(
    ("budget", "accepted"),
    [(len(INVALID_RECORDS), True), (len(INVALID_RECORDS) - 1, False)],
)
def test_error_limit_is_inclusive(spark, mixed_files, budget, accepted):
    mixed_result = (
        len(VALID_RECORDS) + len(INVALID_RECORDS),
        len(INVALID_RECORDS),
        accepted,
    )
    expected = [(0, *mixed_result), (1, *mixed_result), (2, 0, 0, True)]
    assert_same_rows(csv_checks.check_budget(spark, mixed_files, budget), expected)


@pytest.mark.parametrize(
    ("sql_type", "good", "bad"),
    [
        (
            "bigint",
            ["-0", "007", "1.0", "9" * 18],
            ["+1", "1.00", "1.", "1e2", "9" * 19, "١", "-"],
        ),
        (
            "double",
            ["7", "-.5", "7.25", "9" * 30],
            ["7.", ".", "1e2", "NaN", "1.2.3", "7 ", "+7"],
        ),
        (
            "timestamp_ntz",
            ["0001-01-01 00:00:00", "2000-02-29 23:59:59"],
            [
                "0000-01-01 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01T00:00:00",
                "2024-01-01",
            ],
        ),
    ],
)
def test_matches_schema_enforces_strict_formats(spark, sql_type, good, bad):
    df = spark.createDataFrame([(value,) for value in good + bad], ["record"])
    assert_same_rows(
        df.filter(matches_schema("record", [sql_type])), [(value,) for value in good]
    )


def test_timestamp_validation_matches_calendar_dates(spark):
    def is_valid_date(year, month, day):
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    days = [(year, 2, 29) for year in range(10_000)]
    days += [(2023, month, day) for month in range(14) for day in range(33)]
    rows = [
        ("{:04d}-{:02d}-{:02d} 00:00:00".format(*day), is_valid_date(*day))
        for day in days
    ]
    df = spark.createDataFrame(rows, ["record", "exists"])
    assert df.filter(
        matches_schema("record", ["timestamp_ntz"]) != F.col("exists")
    ).isEmpty()


def test_short_records_are_null_padded_using_their_file_header(spark, opened):
    files = opened(
        "VendorID,total_amount,x\n1\n2,3,\nbad", "total_amount,vendorid,y,z\n4.5,6"
    )
    short_df = csv_checks.find_short_records(
        spark, files, ["vendorid", "total_amount", "absent"]
    )
    assert_same_rows(short_df, [(0, 2, 1, None, None), (1, 2, 6, 4.5, None)])


def test_finds_quoted_values_at_any_column_position(spark, opened):
    files = opened(
        'Remarks,vendorid\n" a,\nb ",junk\n"plain",1\n"c,d",1,2',
        'id,remarks\n1,5"',
        'id\n"a,b"',
    )
    assert_same_rows(
        csv_checks.find_quoted_values(spark, files, "remarks"),
        [(0, " a,\nb ", 2), (1, '5"', 1)],
    )


def test_single_mismatched_value_widens_inferred_type(spark, opened):
    timestamp = "2024-01-01 00:00:00"
    records = [f"1,1,{timestamp},1,"] * 500 + [
        f'"2",1.0,{timestamp},{timestamp},""',
        "x,x,x,x,x,too many",
    ]
    files = opened("\n".join(["A,b,c,d,e", *records]), "only")
    expected = [
        (0, 1, "A", "bigint", 501),
        (0, 2, "b", "double", 501),
        (0, 3, "c", "timestamp", 501),
        (0, 4, "d", "string", 501),
        (0, 5, "e", "string", 0),
        (1, 1, "only", "string", 0),
    ]
    assert_same_rows(infer_schemas(spark, files), expected)


def test_type_detection_uses_majority_type_but_widens_for_fractions(spark, opened):
    majority = "1,1,2024-01-01 00:00:00,word,1.0,junk"
    minority = "two,1.5,unset,1,1.5,7"
    records = ["a,b,c,d,vendorid,extra"] * 20 + [majority] * 6 + [minority] * 5
    ((file, mostly_text_columns),) = detect_layouts(spark, opened("\n".join(records)))
    assert file.layout.types == (
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "bigint",
        "double",
    )
    assert mostly_text_columns == {"d", "extra"}


def test_multipart_directory_with_special_characters_reads_as_one_file(spark, tmp_path):
    folder = tmp_path / "odd [name] 100% é" / "trips.csv.gz"
    write_gzip(folder / "a.csv.gz", "\N{BYTE ORDER MARK}id\n1\n")
    write_gzip(folder / "b.csv.gz", "id\r\n2")
    (folder / "_SUCCESS").touch()
    assert_same_rows(
        read_records(spark, open_csv_files(spark, {9: folder})), [(9, "1"), (9, "2")]
    )


def test_unexpected_source_path_fails_the_job(spark, mixed_files, monkeypatch):
    monkeypatch.setattr(Location, "url", "spelled:/otherwise")
    with pytest.raises(PySparkException, match="Unexpected path"):
        csv_checks.count_records(spark, mixed_files).collect()


@pytest.mark.parametrize("reordered", "abc")
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, reordered):
    for part in "abc":
        write_gzip(
            tmp_path / f"{part}.csv.gz", "b,a\n2,1" if part == reordered else "a,b\n1,2"
        )
    with pytest.raises(UnreadableFileError, match="one header"):
        read_records(spark, open_csv_files(spark, {0: tmp_path})).count()


@pytest.mark.parametrize("content", ["", "a,A\n1,2"])
def test_rejects_missing_header_or_duplicate_column_names(opened, content):
    with pytest.raises(UnreadableFileError):
        opened(content)


def test_unnamed_columns_get_positional_names(opened):
    assert opened(',"A",')[0].header == ("_c0", "A", "_c2")


def test_only_large_files_are_repartitioned(spark, opened):
    files = opened("\n".join(["id", *["7"] * 200_000]))
    assert "Exchange" not in get_query_plan(read_records(spark, files))
    repartitioned_df = read_records(spark, files, small_part_bytes=100)
    partition_sizes = [
        row["count"]
        for row in repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 100_000


def test_large_middle_part_file_is_repartitioned(spark, tmp_path):
    for part, record_count in {"a": 1, "b": 50_000, "c": 1}.items():
        write_gzip(
            tmp_path / f"{part}.csv.gz",
            "\n".join(["id", *map(str, range(record_count))]),
        )
    files = open_csv_files(spark, {0: tmp_path})
    assert "Exchange" in get_query_plan(
        read_records(spark, files, small_part_bytes=100)
    )


def test_empty_file_list_returns_no_rows(spark):
    for report_fn in (csv_checks.check_budget, csv_checks.bad_records, infer_schemas):
        assert report_fn(spark, []).isEmpty()
    assert csv_checks.find_short_records(spark, [], ["vendorid"]).isEmpty()


def test_uncompressed_sizes_count_every_byte(spark, tmp_path):
    contents = [
        b"",
        "\N{BYTE ORDER MARK}a,é\r\n\r\n1".encode(),
        b"\xff\0" * tasks.CHUNK_BYTES,
    ]
    paths = {n: tmp_path / f"{n}.gz.tmp" for n in range(len(contents))}
    for path, content in zip(paths.values(), contents, strict=True):
        path.write_bytes(gzip.compress(content))
    paths[3] = tmp_path / "members.gz"
    paths[3].write_bytes(gzip.compress(b"abc") + gzip.compress(b"de"))
    paths[4] = write_gzip(tmp_path / "parts" / "a.gz", "abc").parent
    write_gzip(paths[4] / "b.gz", "defg")
    expected = [(0, 0, 0.0), (1, 12, 0.0), (2, 2**24, 16.0), (3, 5, 0.0), (4, 7, 0.0)]
    assert_same_rows(uncompressed_sizes(spark, paths), expected)
