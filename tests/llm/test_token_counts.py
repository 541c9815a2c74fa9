from collections import Counter
from collections.abc import Iterator

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from bagwarden.llm import queries
from bagwarden.llm.token_counts import (
    PieceMatcher,
    PrefixTrie,
    UnigramModel,
    count_pre_tokens,
    load_unigram_model,
    with_token_count,
)
from bagwarden.llm.token_ids import resolve_tokenizer_path
from tests.llm import corpus
from tests.llm.corpus import collect_multiset, create_documents_df
from tests.support import executed_plan


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return load_unigram_model(resolve_tokenizer_path(queries.PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def count_by_library(model):
    fallback_vocab = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    unigram = Unigram([*fallback_vocab, *model.scores.items()], 0, True)
    return lambda text: (
        sum(len(unigram.tokenize("▁" + word)) for word in text.split(" "))
        if text
        else 0
    )


def segmentations(word: str, scores: dict[str, int]) -> Iterator[tuple[int, int]]:
    """Yield the cost and token count of every possible segmentation of the word."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in scores or end == 1:
            byte_fallback = 10 - min(scores.values()), len(word[0].encode())
            cost, tokens = (
                (-scores[word[:end]], 1) if word[:end] in scores else byte_fallback
            )
            yield from (
                (cost + suffix_cost, tokens + suffix_tokens)
                for suffix_cost, suffix_tokens in segmentations(word[end:], scores)
            )


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abé😀", max_size=9), max_size=12),
    st.sampled_from([0, 5, 1000]),
)
def test_counts_match_brute_force_and_trie_has_one_node_per_prefix(
    scores, words, depth
):
    matcher = PieceMatcher(UnigramModel(scores, byte_fallback=True))
    assert count_pre_tokens(words, matcher, depth).tolist() == [
        min(segmentations(word, scores))[1] for word in words
    ]
    assert PrefixTrie(words, matcher).n_nodes == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_unknown_character_is_one_token_without_byte_fallback():
    assert count_pre_tokens(
        ["a😀a"], PieceMatcher(UnigramModel({"a": -1}, byte_fallback=False))
    ).tolist() == [3]


def test_edge_case_token_counts_match_unigram_tokenizer(spark, model, count_by_library):
    rows = corpus.make_edge_case_rows()
    counts_df = with_token_count(
        corpus.with_colliding_columns(create_documents_df(spark, rows)), model
    )
    assert collect_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, count_by_library(text)) for doc_id, text in rows
    )
    assert corpus.preserves_colliding_columns(counts_df)


def test_empty_input_returns_no_rows(spark, model):
    assert with_token_count(create_documents_df(spark, []), model).collect() == []


def test_query_matches_unigram_and_approximates_bpe_counts_without_shuffle(
    spark, sample_dir, count_by_library
):
    result_df = queries.token_counts(spark, sample_dir)
    texts = dict(
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = dict(result_df.collect())
    assert counts == {doc_id: count_by_library(text) for doc_id, text in texts.items()}
    bpe_ids = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_TOKENIZER)
    ).encode(list(texts.values()))
    assert sum(counts.values()) == pytest.approx(sum(map(len, bpe_ids)), rel=0.05)
    assert "Exchange" not in executed_plan(result_df)
