"""Count tokens under a unigram language model (Kudo, 2018) without materialising them.

The best segmentation of a prefix doesn't depend on what follows it, so the distinct pre-tokens of many texts can
share one trie. Each node's Viterbi score is computed once, and a pre-token's terminal node holds its token count.
"""

import math
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from bagwarden.llm.arrays import Lists, map_text_slices, dictionary_encode
from bagwarden.llm.frames import set_default_arrow_batch_size, sanitize_text

WORD_START = "▁"
TRIE_DEPTH = 64

_TRIE_TEXT_BYTES = 8 << 20
_UNKNOWN_PENALTY = 10
_SCORE_UNITS = 1 << 20
_CHARACTERS = 1 << 21
_MAX_CACHED_STEPS = 1 << 17

# The trie stores score * _TOKENS_RANGE - token count, so the maximum has the best score, then the fewest tokens.
_TOKENS_RANGE = 1 << 16
_UNREACHABLE_SCORE = -(1 << 61)

Matches = tuple[tuple[int, int, int], ...]


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model holding the log probability of each piece.

    An unknown character counts as one token, or as one token per byte if ``byte_fallback`` is set.
    """

    scores: Mapping[str, float]
    byte_fallback: bool


def load_unigram_model(path: str) -> UnigramModel:
    """Load the pieces and their scores from a SentencePiece model file.

    BPE models store merge ranks instead of scores. These are converted to probabilities using Zipf's law, giving a
    unigram model over the same vocabulary whose token counts approximate, but do not equal, the BPE counts.
    """
    processor = SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    normal_ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in normal_ids
    }
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
        ranked_pieces = sorted(scores, key=scores.__getitem__, reverse=True)
        scores = {
            piece: -math.log(rank * harmonic_sum)
            for rank, piece in enumerate(ranked_pieces, 1)
        }
    return UnigramModel(scores, any(map(processor.is_byte, range(len(processor)))))


def with_token_count(
    docs_df: DataFrame,
    model: UnigramModel,
    name: str = "n_tokens",
    trie_depth: int = TRIE_DEPTH,
) -> DataFrame:
    """Add or replace the column ``name`` with the token count of the full text's most likely segmentation.

    The text is split on spaces into pre-tokens, each prefixed with ``WORD_START``; it isn't normalised. Ties between
    segmentations are broken by fewest tokens. Null or empty text has zero tokens. Rows are processed independently,
    without a shuffle, and other columns are preserved. Pre-tokens longer than ``trie_depth`` characters gain little
    from prefix sharing, so they are scored outside the trie with the same result.
    """
    if not 0 <= trie_depth <= 1000:
        raise ValueError("the trie's depth must be from 0 to 1000")

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = PieceMatcher(model)
        for texts in batches:
            yield map_text_slices(
                lambda chunk: _count_text_tokens(chunk, matcher, trie_depth),
                texts,
                _TRIE_TEXT_BYTES,
            )

    set_default_arrow_batch_size(docs_df.sparkSession)
    return docs_df.withColumn(name, arrow_udf(count_tokens, "long")(sanitize_text()))


def count_pre_tokens(
    pre_tokens: list[str], matcher: "PieceMatcher", trie_depth: int = TRIE_DEPTH
) -> np.ndarray:
    """Return the number of tokens in each pre-token."""
    counts = PrefixTrie(
        [word if len(word) <= trie_depth else "" for word in pre_tokens], matcher
    ).terminal_counts
    for index, word in enumerate(pre_tokens):
        if len(word) > trie_depth:
            counts[index] = _count_single_pre_token(word, matcher)
    return counts


def _count_text_tokens(
    texts: pa.Array, matcher: "PieceMatcher", trie_depth: int
) -> pa.Array:
    words, vocabulary = dictionary_encode(pc.split_pattern(texts, " "))
    counts = count_pre_tokens(
        [WORD_START + word for word in vocabulary.to_numpy(False)], matcher, trie_depth
    )
    return pa.array(
        np.where(
            pc.binary_length(texts).to_numpy() > 0, words.total(counts[words.values]), 0
        )
    )


class PieceMatcher(dict[str, tuple[str, Matches]]):
    """A state transition table for matching vocabulary pieces, computed lazily and cached.

    A state is the longest suffix of the text read so far that is a proper prefix of a piece. Each key is a state plus
    the next character, and maps to the next state and the matches ending at that character. A match is a tuple of
    (length in characters, score, token count). Scores are integers so that ties don't depend on summation order.
    """

    def __init__(self, model: UnigramModel) -> None:
        super().__init__()
        self._scores = {
            piece: round(score * _SCORE_UNITS) for piece, score in model.scores.items()
        }
        self._prefixes = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self._unknown_score = (
            min(self._scores.values(), default=0) - _UNKNOWN_PENALTY * _SCORE_UNITS
        )
        self._byte_fallback = model.byte_fallback
        self.longest_piece = max(map(len, self._scores), default=1)

    def __missing__(self, key: str) -> tuple[str, Matches]:
        suffixes = [key[start:] for start in range(len(key))]
        matches = [
            (len(suffix), self._scores[suffix], 1)
            for suffix in suffixes
            if suffix in self._scores
        ]
        if key[-1] not in self._scores:
            matches.append(
                (
                    1,
                    self._unknown_score,
                    len(key[-1].encode()) if self._byte_fallback else 1,
                )
            )
        if len(self) >= _MAX_CACHED_STEPS:
            self.clear()
        self[key] = next(
            (suffix for suffix in suffixes if suffix in self._prefixes), ""
        ), tuple(matches)
        return self[key]


class PrefixTrie:
    """A trie of pre-tokens, built and scored one level at a time.

    Each node is a distinct (parent, character) pair and keeps the Viterbi scores along its path, going back as far
    as the longest piece. ``terminal_counts`` holds the token count at each pre-token's terminal node.
    """

    def __init__(self, pre_tokens: list[str], matcher: PieceMatcher) -> None:
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = Lists.of_sizes(
            np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4"), lengths
        )
        self.n_nodes = 0
        self.terminal_counts = np.zeros(len(pre_tokens), np.int64)
        self._matcher = matcher
        self._endings = [""]
        self._ending_of_node = np.zeros(1, np.int64)
        self._values = np.zeros((1, 1), np.int64)

        active_rows = np.flatnonzero(lengths)
        node_ids = np.zeros(len(active_rows), np.int64)
        for depth in range(lengths.max(initial=0)):
            characters = code_points.values[code_points.bounds[active_rows] + depth]
            edges, node_ids = np.unique(
                node_ids * _CHARACTERS + characters, return_inverse=True
            )
            self._add_level(*np.divmod(edges, _CHARACTERS))
            is_terminal = lengths[active_rows] == depth + 1
            self.terminal_counts[active_rows[is_terminal]] = (
                -self._values[0, node_ids[is_terminal]] % _TOKENS_RANGE
            )
            active_rows = active_rows[~is_terminal]
            node_ids = node_ids[~is_terminal]

    def _add_level(self, parents: np.ndarray, characters: np.ndarray) -> None:
        transitions, inverse = np.unique(
            self._ending_of_node[parents] * _CHARACTERS + characters,
            return_inverse=True,
        )
        match_scores = np.full(
            (len(self._values), len(transitions)), _UNREACHABLE_SCORE
        )
        state_to_id, next_state_ids = {}, []
        for index, transition in enumerate(transitions.tolist()):
            state, matches = self._matcher[
                self._endings[transition // _CHARACTERS] + chr(transition % _CHARACTERS)
            ]
            next_state_ids.append(state_to_id.setdefault(state, len(state_to_id)))
            for length, score, n_tokens in matches:
                match_scores[length - 1, index] = score * _TOKENS_RANGE - n_tokens
        ancestor_scores = self._values.take(parents, axis=1)
        best_scores = (ancestor_scores + match_scores.take(inverse, axis=1)).max(axis=0)
        self._values = np.vstack(
            [best_scores, ancestor_scores[: self._matcher.longest_piece - 1]]
        )
        self._endings, self._ending_of_node = (
            list(state_to_id),
            np.array(next_state_ids)[inverse],
        )
        self.n_nodes += len(parents)


def _count_single_pre_token(pre_token: str, matcher: PieceMatcher) -> int:
    """Count the tokens in one pre-token in constant memory, using the same Viterbi recurrence as the trie."""
    state = ""
    window = deque([(0, 0)], matcher.longest_piece)
    for character in pre_token:
        state, matches = matcher[state + character]
        window.append(
            min(
                (window[-length][0] - score, window[-length][1] + n_tokens)
                for length, score, n_tokens in matches
            )
        )
    return window[-1][1]
