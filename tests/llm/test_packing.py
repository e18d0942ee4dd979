"""Test tokenization, layout planning and packing against the reference tokenizer and best-fit decreasing."""

import bisect
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import packing
from evenkeel.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from evenkeel.llm.packing_plan import plan_layouts
from evenkeel.llm.tokens import BARE_WORD_PATTERN, WordwiseEncoder
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZ7.,!'sÿ \n\t\r\x00\x1c\x85\xa0  　é한😀",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise(definition) -> WordwiseEncoder:
    return WordwiseEncoder(definition)


def count_sequences(layouts) -> int:
    return sum(layout.sequences for layout in layouts)


@settings(max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_wordwise_encoding_matches_tokenizer(wordwise, encode, texts):
    ids, offsets = wordwise.encode(pa.array(["before the slice", *texts])[1:])
    assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_pre_tokenizer_does_not_split_bare_words(wordwise):
    characters = pa.array(
        [
            chr(code_point)
            for code_point in range(0x110000)
            if not 0xD800 <= code_point <= 0xDFFF
        ]
    )
    letters = "".join(
        characters.filter(
            pc.match_substring_regex(characters, BARE_WORD_PATTERN)
        ).to_pylist()
    )
    assert len(wordwise.tokenizer.pre_tokenizer.pre_tokenize_str(f" {letters}")) == 1


def test_rejects_tokenizer_incompatible_with_wordwise_encoding():
    with pytest.raises(ValueError, match="word by word"):
        WordwiseEncoder(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                encoding="utf-8"
            )
        )


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@given(st.lists(st.integers(1, 24), max_size=80))
def test_layouts_cover_all_chunks_and_leave_no_room_for_later_chunks(lengths):
    layouts = plan_layouts(Counter(lengths), 24)
    assert sorted(
        length for layout in layouts for length in layout.lengths * layout.sequences
    ) == sorted(lengths)
    for index, layout in enumerate(layouts):
        assert (
            0
            <= 24 - sum(layout.lengths)
            < min((min(later.lengths) for later in layouts[index + 1 :]), default=25)
        )


@pytest.mark.parametrize("typical", [80, 250, 700])
def test_sequence_count_is_within_one_percent_of_lower_bound(typical):
    rng = random.Random(typical)
    lengths = [
        int(typical * rng.lognormvariate(0, 1)) % 1024 + 1 for _ in range(30_000)
    ]
    assert (
        count_sequences(plan_layouts(Counter(lengths), 1024))
        < 1.01 * sum(lengths) / 1024
    )


def test_exact_fit_layouts_beat_best_fit_decreasing_at_scale():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    billion = 10**9
    assert best_fit_decreasing(Counter(counts).elements(), 100) == 11
    layouts = plan_layouts(
        {length: count * billion for length, count in counts.items()}, 100
    )
    assert layouts == [((51, 26, 23), 6 * billion), ((27, 27, 23, 23), 3 * billion)]


def test_documents_round_trip_through_packed_sequences(spark, encode, monkeypatch):
    monkeypatch.setattr(packing, "_TEXT_BYTES_AT_ONCE", 2000)
    texts = [prose(words, words) for words in range(0, 90)] + ["the same"] * 60
    packed_df = pack_chunks(chunk_documents(documents(spark, texts), 64, end_id=2), 64)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    restored = [[] for _ in texts]
    for doc_id, chunk_index, start, length, sequence_id, offset in collect_sorted(
        packed_df.drop("ids")
    ):
        assert start == len(restored[doc_id]) and (chunk_index == 0 or length == 64)
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == [[*encode(text), 2] for text in texts]
    num_tokens = sum(map(len, restored))
    assert (
        sum(map(len, sequences.values())) == num_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.03 * num_tokens / 64
    )


def test_handles_edge_case_rows(spark, encode):
    packed_df = pack_chunks(
        with_conflicting_columns(
            chunk_documents(make_edge_case_documents(spark), 1024, end_id=2).drop("ids")
        ),
        1024,
    )
    token_counts = Counter()
    sequence_lengths = Counter()
    for sequence_id, offset, length, doc_id in collect_sorted(
        packed_df, "sequence_id", "offset", "length", "doc_id"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= 1024
        sequence_lengths[sequence_id] += length
        token_counts[doc_id] += length
    assert token_counts == sum(
        (
            Counter({doc_id: len(encode(text)) + 1})
            for doc_id, text, _ in EDGE_CASE_ROWS
        ),
        Counter(),
    )


def test_packing_null_id_chunks_is_independent_of_partitioning(spark):
    chunks_df = spark.range(40).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "4L AS length", "id AS checksum"
    )
    assert collect_sorted(pack_chunks(chunks_df, 8)) == collect_sorted(
        pack_chunks(chunks_df.repartition(3), 8)
    )


def test_handles_empty_input(spark):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), 8, end_id=2), 8).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, 8)
