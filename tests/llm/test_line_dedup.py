import random

import pytest

from tests.llm.support import generate_text, texts, with_extra_columns
from tests.support import assert_same_rows, data_dir
from tripflow.llm import queries
from tripflow.llm.line_dedup import dedup_lines, find_duplicate_lines
from tripflow.queries.inputs import read_table


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    char_pairs = enumerate(zip(left, right, strict=False))
    first_mismatch = next((i for i, (a, b) in char_pairs if a != b), None)
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + i :], right[first_mismatch + j :], max_edits - 1
        )
        for i, j in edit_offsets
    )


def reference_repeated_lines(rows, max_edits, min_chars=10):
    def is_near_duplicate(seen_line, line):
        return is_within_edit_distance(
            seen_line,
            line,
            max_edits if min(len(seen_line), len(line)) >= min_chars else 0,
        )

    seen = []
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            if line.strip():
                if first_match := next(
                    (
                        position
                        for position, seen_line in seen
                        if is_near_duplicate(seen_line, line)
                    ),
                    None,
                ):
                    yield doc_id, line_no, *first_match
                seen.append(((doc_id, line_no), line))


def generate_mutated_rows(lengths, seed):
    """Generate rows of line variants zero or more edits apart, including edits at either end."""
    rng, lines = random.Random(seed), []
    for length in lengths:
        variants = ["".join(rng.choices("ab é🙂", k=length))]
        for _ in range(14):
            line = rng.choice(variants)
            boundary_positions = [0, len(line) - 1, len(line)]
            random_positions = rng.choices(range(length), k=5)
            position = rng.choice(boundary_positions + random_positions)
            replacement = rng.choice(["", *"abé"])
            variants.append(
                line[:position] + replacement + line[position + rng.randrange(2) :]
            )
        lines += variants
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i::20])) for i in range(20)]


@pytest.mark.parametrize(
    ("edits", "lengths"),
    [(0, [12, 40]), (1, [*range(1, 52), 97, 770, 3000]), (2, [3, 9, 16, 30])],
)
def test_duplicate_lines_match_brute_force(spark, edits, lengths, nothing_is_small):
    rows = generate_mutated_rows(lengths, seed=edits)
    duplicates_df = find_duplicate_lines(texts(spark, rows), edits, min_chars=2)
    assert_same_rows(duplicates_df, reference_repeated_lines(rows, edits, min_chars=2))


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_removes_short_lines_only_on_exact_match(spark, edits):
    rows = [(1, "Home\n\nx\nHome\n123456789"), (2, "Hose\n\nHome\nx\ny\n1234567890")]
    expected = [(1, "Home\n\nx\n123456789", 1), (2, "Hose\n\ny\n1234567890", 2)]
    assert_same_rows(dedup_lines(texts(spark, rows), edits), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark, assert_native):
    long_text = generate_text(1, 30_000)
    mostly_blank_text = "short\n\n           \n"
    cases = [
        ((None, "read our newsletter"), "read our newsletter", 0),
        ((1, f"Read our newsletter\n{mostly_blank_text}"), mostly_blank_text, 1),
        ((2, mostly_blank_text), mostly_blank_text.removeprefix("short\n"), 1),
        *[((3, "twice in a row\ntwice in a row"), "twice in a row", 1)] * 2,
        ((4, "twice in a rowx"), "", 1),
        ((5, "twice in a rwo"), "twice in a rwo", 0),
        ((6, None), None, 0),
        ((7, ""), "", 0),
        ((8, long_text), long_text, 0),
        ((9, f"{long_text[:123_456]}#{long_text[123_456:]}\nend"), "end", 1),
    ]
    docs = texts(spark, [row for row, *_ in cases])
    result_df = dedup_lines(
        with_extra_columns(docs, "n_lines_removed key removed line")
    )
    expected = [
        (row[0], *expected_values, *["mine"] * 4) for row, *expected_values in cases
    ]
    assert_same_rows(result_df, expected)
    assert_native(result_df)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(texts(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    sf_dir = data_dir("sf0.001")
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    duplicate_positions = {
        duplicate[:2] for duplicate in reference_repeated_lines(rows, 1)
    }
    expected = [
        (
            i,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if (i, n) not in duplicate_positions
            ),
        )
        for i, text in rows
    ]
    result_df = queries.deduplicated_lines(spark, sf_dir).select(
        "doc_id", "text", "n_chars"
    )
    assert duplicate_positions
    assert_same_rows(result_df, [(i, text, len(text)) for i, text in expected])
