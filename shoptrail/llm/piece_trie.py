"""Viterbi segmentation of sorted words into pieces, reusing scores across common prefixes.

Sorted words are the leaves of a trie in depth-first order. The forward scores along the path to one word stay
valid for the prefix it shares with the next, so each node of the trie is scored once.

In a unigram model, a transition's score is its piece's log probability. A BPE model has no such scores, but
a sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its own text (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). A BPE transition scores 0 if it satisfies that rule and
negative infinity otherwise, so the only remaining path is the model's own encoding.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from sys import intern

_CACHE_SIZE = 1 << 18
_UNKNOWN_PENALTY = 10.0

StepScorer = Callable[[str, str], float]


def make_unigram_scorer(scores: Mapping[str, float]) -> StepScorer:
    """Return a scorer that ignores the previous piece. An unknown character scores below every known piece."""
    unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
    return lambda _, piece: scores.get(piece, unknown_score)


def make_bpe_scorer(scores: Mapping[str, float]) -> StepScorer:
    """Return a scorer that allows two adjacent pieces only if BPE merges, highest score first, reproduce the pair."""

    @lru_cache(_CACHE_SIZE)
    def score_step(prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        merge_scores = [
            scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while (best_score := max(merge_scores, default=-inf)) > -inf:
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del merge_scores[merge_idx]
            for pair_idx in range(
                max(merge_idx - 1, 0), min(merge_idx + 1, len(merge_scores))
            ):
                merge_scores[pair_idx] = scores.get(
                    symbols[pair_idx] + symbols[pair_idx + 1], -inf
                )
        return (
            0.0 if symbols == ([prev_piece, piece] if prev_piece else [piece]) else -inf
        )

    return score_step


class PieceTrie:
    """Segments words into ``pieces`` and single unknown characters. Transition scores must not exceed 0."""

    def __init__(self, pieces: Iterable[str], step_score: StepScorer):
        pieces = set(pieces)
        prefixes = {piece[:length] for piece in pieces for length in range(len(piece))}
        self._advance = lru_cache(_CACHE_SIZE)(
            partial(_match_suffixes, pieces, prefixes)
        )
        self._step_score = step_score

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the highest-scoring segmentation of each word, breaking ties by the longer last piece."""
        advance = self._advance
        step_score = self._step_score
        # One entry per node from the root down: (forward score, last piece of its best path, extendable suffix).
        path = [(0.0, "", "")]
        prev_word = ""
        for word in sorted_words:
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]
            tail = path[-1][2]
            for next_char in word[common_prefix_len:]:
                tail, matches = advance(tail + next_char)
                best_score, best_piece = -inf, next_char
                for offset, piece in matches:
                    score, prev_piece, _ = path[offset]
                    score += step_score(prev_piece, piece)
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if not score:
                            break
                path.append((best_score, best_piece, tail))
            pieces, node = [], len(word)
            while node:
                pieces.append(path[node][1])
                node -= len(pieces[-1])
            pieces.reverse()
            yield pieces
            prev_word = word


def _match_suffixes(
    pieces: set[str], beginnings: set[str], tail: str
) -> tuple[str, list[tuple[int, str]]]:
    """Return the longest suffix of ``tail`` that can extend to a piece, and the pieces ending ``tail``, longest first."""
    suffixes = [tail[start:] for start in range(len(tail) + 1)]
    matches = [
        (-len(suffix), intern(suffix))
        for suffix in suffixes
        if suffix in pieces or len(suffix) == 1
    ]
    return intern(next(suffix for suffix in suffixes if suffix in beginnings)), matches
