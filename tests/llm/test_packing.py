import json
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bagwarden.llm import packing, queries, token_ids
from bagwarden.llm.packing import (
    Piece,
    balance_pieces,
    pack_windows,
    pack_documents,
    explode_pieces,
)
from bagwarden.llm.token_ids import TextEncoder, resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import executed_plan, session_settings


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@pytest.fixture(
    scope="module", params=[queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"]
)
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        resolve_tokenizer_path(request.param)
    )


_FRAGMENTS = st.sampled_from(
    [*"  \n\t\xa0\x85.,'a", "  ", "'s", "The", "12", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:]).each()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_alphabetic_words_are_encoded_once_without_resplitting(path, monkeypatch):
    encoder = TextEncoder(path)
    resplit_inputs = []
    words = [" café", " groß", " está", " слово", " λόγος", " plain"]
    text = "".join(first + second for first in words for second in words)
    original_ids_fn = encoder._ids
    monkeypatch.setattr(
        encoder, "_ids", lambda run: resplit_inputs.extend(run) or original_ids_fn(run)
    )
    assert (
        encoder.encode(pa.array([text])).values.tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )
    assert sorted(encoder._words.to_pylist()) == sorted(words)
    assert resplit_inputs == []


def test_one_and_two_byte_characters_match_full_text_encoding(encoders):
    encoder, tokenizer = encoders
    texts = [
        f"{c} a{c}b {c}{c}  {c}., {c},\n{c}\n\n {c}'s {c} "
        for c in map(chr, range(0x800))
    ]
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts)).each()]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("oddity", ["merge across words", "whole word", "added word"])
def test_encoder_matches_nonstandard_bpe_tokenizers(path, tmp_path, oddity):
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    text = " iraq qzqz and aqzqzb"
    model = config["model"]
    model["vocab"] |= {"<|endoftext|>": 50256, "qĠ": 50257, "Ġqzqz": 50258}
    model["ignore_merges"] = oddity == "whole word"
    model["merges"][:0] = [["q", "Ġ"]] if oddity == "merge across words" else []
    tokenizer = Tokenizer.from_str(json.dumps(config))
    tokenizer.add_tokens(["qzqz"] if oddity == "added word" else [])
    tokenizer.save(modified_path := str(tmp_path / "odd.json"))
    assert (
        TextEncoder(modified_path).encode(pa.array([text])).values.tolist()
        == tokenizer.encode(text).ids
    )


def test_word_cache_eviction_preserves_token_ids(path, monkeypatch):
    texts = pa.array([generate_text(random.Random(0), 500)])
    encoder = TextEncoder(path)
    expected = encoder.encode(texts).values.tolist()
    monkeypatch.setattr(token_ids, "_MAX_KNOWN_WORD_BYTES", 100)
    assert encoder.encode(texts).values.tolist() == expected


@pytest.mark.parametrize(("count", "loads"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_matches_textbook_partitions(count, loads):
    pieces = [Piece(length, length, 0) for length in (8, 7, 6, 5, 4)]
    assert [window.load for window in balance_pieces(pieces, count)] == loads


def test_window_count_increases_until_no_window_overflows():
    assert [window.load for window in pack_windows([6, 6, 6, 6, 6], 10)] == [6] * 5


@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 20))
def test_packs_each_token_once_without_splitting_documents_that_fit(lengths, capacity):
    windows = pack_windows(lengths, capacity)
    pieces = [piece for window in windows for piece in window.pieces]
    assert all(
        0 < window.load == sum(p.length for p in window.pieces) <= capacity
        for window in windows
    )
    tokens = sorted(
        (p.document, p.start + offset) for p in pieces for offset in range(p.length)
    )
    assert tokens == [
        (document, offset)
        for document, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert all(
        p.length == lengths[p.document]
        for p in pieces
        if lengths[p.document] <= capacity
    )


@given(
    st.lists(st.integers(1, 50), max_size=60),
    st.integers(1, 20),
    st.sampled_from([0, 0.02, 0.2]),
)
def test_documents_that_fit_are_split_only_to_reduce_window_count(
    lengths, capacity, tolerated_padding
):
    baseline_windows = pack_windows(lengths, capacity)
    windows = pack_windows(lengths, capacity, tolerated_padding)
    assert windows == baseline_windows or len(windows) < len(baseline_windows)
    assert all(
        0 < window.load == sum(p.length for p in window.pieces) <= capacity
        for window in windows
    )
    tokens = sorted(
        (p.document, p.start + offset)
        for w in windows
        for p in w.pieces
        for offset in range(p.length)
    )
    assert tokens == [
        (document, offset)
        for document, length in enumerate(lengths)
        for offset in range(length)
    ]


@pytest.mark.parametrize("length", [350, 513, 600, 900])
def test_padding_stays_low_for_hard_to_pack_uniform_lengths(length):
    lengths = [length] * 2000
    assert sum(lengths) > 0.97 * 1024 * len(
        pack_windows(lengths, 1024, tolerated_padding=0.02)
    )


def test_documents_are_not_split_when_padding_is_within_tolerance():
    assert [
        window.load for window in pack_windows([6] * 40, 8, tolerated_padding=0.25)
    ] == [6] * 40


def test_edge_case_documents_round_trip_through_packing(spark, path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    rows = [
        *enumerate(generate_text(rng, rng.randint(1, 100)) for _ in range(200)),
        *corpus.make_edge_case_rows(),
    ]
    sequences_df = pack_documents(
        corpus.with_colliding_columns(create_documents_df(spark, rows)),
        path,
        capacity=128,
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_pieces(sequences_df).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), position, token)
        for doc_id, ids in encoded_docs
        for position, token in enumerate(ids)
    )


def test_packing_is_independent_of_row_order_and_batch_size_within_partition(
    spark, path, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_BYTES", 10_000)
    rng = random.Random(1)
    rows = [(i // 2, generate_text(rng, 20)) for i in range(60)]
    baseline = pack_documents(create_documents_df(spark, rows, 1), path, 128).collect()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            pack_documents(
                create_documents_df(spark, rows[::-1], 1), path, 128
            ).collect()
            == baseline
        )
    assert sum(len(sequence.pieces) for sequence in baseline) == 60


def test_empty_input_returns_no_sequences(spark, path):
    assert (
        explode_pieces(pack_documents(create_documents_df(spark, []), path)).count()
        == 0
    )


def test_query_has_valid_checksums_contiguous_pieces_low_padding_and_no_shuffle(
    spark, sample_dir, path
):
    tokenizer = Tokenizer.from_file(path)
    result_df = queries.packed_pieces(spark, sample_dir)
    documents = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        for row in documents
    }
    end_offsets = defaultdict(int)
    for piece in result_df.orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) == 1024
    assert (
        sum(end_offsets.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(end_offsets)
    )
    assert "Exchange" not in executed_plan(result_df)
