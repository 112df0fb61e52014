"""Round-trip tests for sequence packing against the reference tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from tests.builders import to_sorted_tuples
from tests.llm.builders import (
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm.packing import (
    PackingLimits,
    assemble_sequences,
    pack_examples,
    place_examples,
)
from tillroll.llm.queries import packed_documents
from tillroll.llm.tokenizing import Encoder, default_tokenizer_path


@cache
def tokenizers(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, Encoder]:
    definition = (
        Path(default_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(definition)


def ids_of(text: str | None) -> list[int]:
    return tokenizers()[0].encode(text or "", add_special_tokens=False).ids


def assert_valid_sequences(pieces: list, max_tokens: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= max_tokens - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_packs_each_sample_token_exactly_once(spark, sample_dir):
    rows = read_sample_rows(sample_dir("sf0.01"), "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in rows
    }
    pieces = packed_documents(spark, sample_dir("sf0.01")).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 1024 * len(
        assert_valid_sequences(pieces, 1024)
    )


def test_packing_edge_case_rows_is_complete_and_order_independent(spark):
    long_text = generate_prose(Random(1), 50_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (3, "other"),
        (4, long_text),
    ]
    pieces_df = pack_examples(
        with_conflicting_columns(documents(spark, rows)).coalesce(1)
    )
    pieces = pieces_df.collect()
    assert_valid_sequences(pieces, 1024)
    packed_counts = Counter(
        (row.doc_id, token_id)
        for row in pieces
        for token_id in np.frombuffer(row.ids, "<u4")
    )
    assert packed_counts == Counter(
        (doc_id, token_id) for doc_id, text in rows for token_id in [*ids_of(text), 0]
    )
    assert to_sorted_tuples(
        pack_examples(documents(spark, rows[::-1]).coalesce(1))
    ) == to_sorted_tuples(pieces_df)
    assert pack_examples(documents(spark, [])).collect() == []


def test_packs_instruction_examples_within_limits_without_splitting(spark):
    rng = Random(2)
    limits = PackingLimits(tokens=512, segments=6, loss_tokens=256, min_filler=None)
    rows = [
        (n, *(generate_prose(rng, rng.randint(1, 60)) for _ in "ab"))
        for n in range(400)
    ]
    docs_df = documents(spark, rows).withColumnRenamed("lang", "question").coalesce(1)
    pieces_df = pack_examples(docs_df, limits, prompt="question")
    assert to_sorted_tuples(pieces_df, "doc_id", "loss_tokens", "ids") == [
        (
            n,
            len(ids_of(text)) + 1,
            np.array([*ids_of(question), *ids_of(text), 0], "<u4").tobytes(),
        )
        for n, text, question in rows
    ]
    pieces = pieces_df.collect()
    sequences = assert_valid_sequences(pieces, limits.tokens)
    for sequence in sequences.values():
        assert (
            len(sequence) <= 6 and sum(piece.loss_tokens for piece in sequence) <= 256
        )
    min_sequences = max(
        sum(p.length for p in pieces) / 512, sum(p.loss_tokens for p in pieces) / 256
    )
    assert len(sequences) < 1.1 * min_sequences

    for row in assemble_sequences(pieces_df, 512, pad_id=200).collect():
        token_bytes = b"".join(piece.ids for piece in sequences[row.sequence_id])
        pad_length = 0 if row.n_tokens.bit_count() == 1 else 512 - row.n_tokens
        assert row.ids == token_bytes + bytes([200, 0, 0, 0]) * pad_length


def test_does_not_pad_power_of_two_length_sequence(spark):
    sequences_df = assemble_sequences(
        pack_examples(documents(spark, [(1, "one two three")]))
    )
    assert to_sorted_tuples(sequences_df.select("n_tokens", length("ids"))) == [(4, 16)]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), min_size=1),
    st.builds(PackingLimits, *[st.integers(1, 30)] * 3, st.none() | st.integers(1, 5)),
)
def test_placement_covers_all_tokens_and_respects_limits(examples, limits):
    prompt_lengths, answer_lengths = np.array(examples).T
    packed_counts = Counter()
    loss_counts = Counter()
    usage = defaultdict(lambda: np.zeros(3))
    for piece in place_examples(
        prompt_lengths + answer_lengths, prompt_lengths, limits
    ):
        assert piece.length and piece.start == packed_counts[piece.example]
        assert piece.offset == usage[piece.sequence][0]
        packed_counts[piece.example] += piece.length
        loss_counts[piece.example] += piece.loss_tokens
        usage[piece.sequence] += (piece.length, 1, piece.loss_tokens)
        assert (
            usage[piece.sequence]
            <= (limits.tokens, limits.segments, limits.loss_tokens)
        ).all()
    assert [
        (packed_counts[n] - loss_counts[n], loss_counts[n])
        for n in range(len(examples))
    ] == examples


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("as t'1.,é\n\n  \t\r\xa0\x85\x1c 　я中😀", max_size=25)))
def test_chunked_tokenization_matches_full_text_tokenization(texts):
    encoded = tokenizers()[1](pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in encoded.each()] == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_special_tokens_as_plain_text(name):
    tokenizer, encoder = tokenizers(name)
    text = "It's the end: <|endoftext|>"
    token_ids = encoder(pa.array([text])).values.tolist()
    assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("<|endoftext|>") not in token_ids
