import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_WITH_SOURCE_SCHEMA,
    generate_text,
    texts,
    with_extra_columns,
)
from tests.support import assert_same_rows, data_dir
from tripflow.llm import queries, queue_table
from tripflow.llm.packing import DeficitRoundRobin, assemble_windows, pack_documents
from tripflow.llm.tokens import Encoder
from tripflow.queries.inputs import read_table
from tripflow.scratch import saved

END_TOKEN_ID = 2


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file()))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_TOKEN_ID,
    ]


def pack(docs, window_tokens, **options):
    return pack_documents(
        docs, queries.tokenizer_file(), END_TOKEN_ID, window_tokens, **options
    )


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


def reference_round_robin(sizes, quanta):
    """Yield each token's queue index using standard sequential deficit round robin."""
    remaining = list(sizes)
    deficits = [Fraction(0)] * len(sizes)
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += Fraction(quantum)
            while remaining[queue] and deficits[queue] >= 1:
                deficits[queue] -= 1
                remaining[queue] -= 1
                yield queue


def assert_full_windows(pieces, window_tokens):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window_tokens)
        assert 0 < piece.length <= window_tokens - piece.offset
        position += piece.length


@pytest.mark.parametrize(
    ("sizes", "weights"),
    [
        ([700, 200, 100], [7, 2, 1]),
        ([50, 400, 0, 333], [0.6, 0.3, 0.2, 0.013]),
        ([64], [1]),
    ],
)
def test_window_start_offsets_match_sequential_reference(sizes, weights):
    scheduler = DeficitRoundRobin.of(sizes, weights, window_tokens=32)
    schedule = np.array(list(reference_round_robin(sizes, scheduler.quanta)))
    windows = np.arange(scheduler.windows + 1)
    expected = [
        np.bincount(schedule[: 32 * window], minlength=len(sizes)) for window in windows
    ]
    assert np.array_equal(scheduler.sent_before(windows), expected)


def test_schedule_is_exact_for_very_large_corpus():
    scheduler = DeficitRoundRobin.of(
        [2 * 10**13, 10**13, 10**12, 10**12], [3, 2, 1, 0], 4096
    )
    windows = np.array([0, 10**6, 5 * 10**9, scheduler.windows - 2])
    token_counts = scheduler.sent_before(windows + 1) - scheduler.sent_before(windows)
    assert (token_counts >= 0).all() and (token_counts.sum(axis=1) == 4096).all()
    assert token_counts[1].tolist() == pytest.approx(
        [2048, 4096 / 3, 4096 / 6, 0], abs=2
    )


def test_windows_match_target_mix_until_a_source_is_exhausted(spark, nothing_is_small):
    sources = ["web"] * 60 + ["code"] * 30 + [None] * 20 + ["unweighted"] * 3
    docs = texts(
        spark,
        [(i, generate_text(i, 60), source) for i, source in enumerate(sources)],
        TEXT_WITH_SOURCE_SCHEMA,
    )
    weights = {"web": 0.5, "code": 0.3, None: 0.2}
    pieces = pack(docs, 128, weights=weights).collect()
    assert_full_windows(pieces, 128)
    first_exhaustion_window = min(
        max(p.sequence_id for p in pieces if p.source == source) for source in weights
    )
    assert first_exhaustion_window > 50
    token_counts = defaultdict(Counter)
    cumulative_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    for window in range(first_exhaustion_window):
        cumulative_counts += token_counts[window]
        for source, weight in weights.items():
            assert token_counts[window][source] == pytest.approx(128 * weight, abs=2)
            assert cumulative_counts[source] == pytest.approx(
                128 * weight * (window + 1), abs=2
            )
    assert_same_rows(pack(docs.repartition(7), 128, weights=weights), pieces)


def test_windows_match_target_mix_with_many_sources(spark, nothing_is_small):
    weights = {None: 300, **{f"host{n}": 1 + n % 3 for n in range(400)}}
    rows = [
        (n, generate_text(n, 20 if n % 50 else 400), f"host{n}") for n in range(400)
    ]
    rows += [
        (400, generate_text(400, 3000), None),
        (401, generate_text(401, 500), "unweighted"),
    ]
    docs = texts(spark, rows, TEXT_WITH_SOURCE_SCHEMA)
    pieces = pack(docs, 128, weights=weights).collect()
    assert_full_windows(pieces, 128)
    token_counts = defaultdict(Counter)
    windows_by_source = defaultdict(list)
    cumulative_counts = Counter()
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
        windows_by_source[piece.source].append(piece.sequence_id)
    exhaustion_windows = [max(windows_by_source[source]) for source in weights]
    assert (
        min(windows_by_source["unweighted"])
        >= max(exhaustion_windows)
        > min(exhaustion_windows)
        > 50
    )
    target_counts = {
        source: 128 * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    for window in range(min(exhaustion_windows)):
        cumulative_counts += token_counts[window]
        for source, target_count in target_counts.items():
            assert abs(token_counts[window][source] - target_count) <= 2
            assert abs(cumulative_counts[source] - target_count * (window + 1)) <= 2
    assert_same_rows(pack(docs.repartition(7), 128, weights=weights), pieces)


@pytest.mark.parametrize("epoch_tokens", [7, 10_000])
def test_queue_table_schedule_matches_sequential_reference(
    spark, monkeypatch, epoch_tokens
):
    monkeypatch.setattr(queue_table, "EPOCH_TOKENS", epoch_tokens)
    rows = [
        (0, 50, 1.0),
        (1, 400, 0.3),
        (2, 1, 0.3),
        (3, 333, 1e-12),
        (4, 40, 0.0),
        (5, 9, 0.0),
    ]
    schedule = sorted(
        (
            not weight,
            (position + 1 - queue * queue_table.GOLDEN_RATIO % 1) / (weight or 1),
            queue,
        )
        for queue, size, weight in rows
        for position in range(size)
    )
    expected, queue_offsets = [], Counter()
    for window, start in enumerate(range(0, len(schedule), 32)):
        queues = sorted(queue for *_, queue in schedule[start : start + 32])
        for queue, count in Counter(queues).items():
            expected.append(
                (
                    window,
                    queue,
                    queues.index(queue),
                    queue_offsets[queue],
                    queue_offsets[queue] + count,
                )
            )
        queue_offsets.update(queues)
    queues_df = texts(spark, rows, "queue bigint, size bigint, weight double")
    result_df = queue_table.turns(queues_df, 32, saved)
    columns = ("sequence_id", "queue", "turn_offset", "turn_start", "turn_end")
    assert_same_rows(result_df.select(*columns), expected)


def test_edge_case_rows_round_trip_through_windows(spark, ids_of):
    contents = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> e\u0301 ΟΔΟΣ",
        generate_text(1, 20_000),
    ]
    rows = [(i, text, f"s{i}") for i, text in enumerate(contents)]
    rows += [(None, "no id", None), *[(99, "again and again", "s1")] * 3]
    docs = with_extra_columns(
        texts(spark, rows, TEXT_WITH_SOURCE_SCHEMA), "ids queue row_no start copy_no"
    )
    packed_df = pack(docs, 100, max_queues=3)
    pieces = packed_df.collect()
    windows = assemble_windows(packed_df, 100, pad_id=7).collect()
    assert_full_windows(pieces, 100)
    tokens_by_window = {
        window.sequence_id: unpack_token_ids(window.token_ids) for window in windows
    }
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_tokens = reconstructed[piece.doc_id, piece.copy_no]
        assert piece.start == len(doc_tokens)
        doc_tokens += tokens_by_window[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    expected = {(doc_id, 0): ids_of(text) for doc_id, text, _ in rows}
    assert reconstructed == expected | {
        (99, 1): expected[99, 0],
        (99, 2): expected[99, 0],
    }
    last_window = max(windows)
    assert unpack_token_ids(last_window.token_ids)[last_window.n_tokens :] == [7] * (
        100 - last_window.n_tokens
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k", END_TOKEN_ID), ("byte_bpe_50k", 70_000)]
)
def test_encoder_matches_reference_tokenizer(name, end_id):
    tokenizer_path = queries.tokenizer_file().with_stem(name)
    rng = random.Random(0)
    fragments = [
        *"aaEJ's..,!*|  \t\n1İΣé\xa0\u0301\u030c\u0344🙂\x1c\0",
        "<|endoftext|>",
    ]
    contents = [
        "".join(rng.choices(fragments, k=12)) for _ in range(5000)
    ] + EDGE_CASE_TEXTS
    encoder = Encoder(tokenizer_path, end_id)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for batch in (
        pa.array(contents)[100:],
        pa.array(contents),
        pa.array([], pa.string()),
    ):
        encoded = encoder.encode(batch).tolist()
        actual = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoded]
        assert actual == [
            [*tokenizer.encode(text or "").ids, end_id] for text in batch.tolist()
        ]
    assert bool(encoder._known) == (name == "word_bpe_49k")


def test_empty_input_returns_no_rows(spark):
    assert pack(texts(spark, [], TEXT_WITH_SOURCE_SCHEMA), 16).isEmpty()


def test_query_packs_every_token_exactly_once(spark, ids_of):
    sf_dir = data_dir("sf0.001")
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in read_table(spark, sf_dir, "documents").collect()
    }
    pieces = queries.packed_pieces(spark, sf_dir).collect()
    packed_counts = Counter()
    assert_full_windows(pieces, 4096)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : packed_counts[piece.doc_id]
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
