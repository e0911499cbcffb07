"""Single-pass optimal segmentation of text into vocabulary pieces, using Aho-Corasick matching and Viterbi search."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping
from functools import lru_cache
from math import inf

# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 200_000


class PieceAutomaton:
    """An Aho-Corasick automaton over a trie of vocabulary pieces, with state 0 as its root.

    ``fallback`` holds the failure link from each state to its longest proper suffix in the trie. ``output`` links
    to the longest such suffix that is a complete piece, or to the root if there is none.
    """

    def __init__(self, pieces: Iterable[str]):
        self.moves: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.moves[state].setdefault(character, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.fallback, self.output = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for character, state in self.moves[parent].items():
                suffix = self.fallback[parent]
                while suffix and character not in self.moves[suffix]:
                    suffix = self.fallback[suffix]
                suffix = self.fallback[state] = self.moves[suffix].get(character, 0)
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(state)


class Segmenter:
    """Finds the highest-scoring segmentation of a text.

    In a unigram vocabulary the scores are log probabilities, and each step adds the score of its piece.

    In a BPE vocabulary (``by_merges``) the scores are only merge priorities, and summing them would produce
    different pieces from those the model was trained on. However, a segmentation matches the BPE output if and only
    if re-encoding each adjacent pair on its own returns the same pair. A step therefore scores 0 if this holds for
    its piece and the previous one, and ``-inf`` otherwise, which leaves one valid path to each position.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._automaton = PieceAutomaton(scores)
        self._step = (
            lru_cache(_PAIR_CACHE_SIZE)(self._merge_step)
            if by_merges
            else self._unigram_step
        )
        # Cached per position of the most recent text: automaton state, best score and last piece of the best path.
        self._searched = ""
        self._states = [0]
        self._best = [0.0]
        self._last = [""]

    def _unigram_step(self, prev_piece: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, prev_piece: str, piece: str) -> float:
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            merge_idx = priorities.index(max(priorities))
            if priorities[merge_idx] == -inf:
                break
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return (
            0.0 if symbols == ([prev_piece, piece] if prev_piece else [piece]) else -inf
        )

    def cut(self, text: str) -> list[str]:
        """Return the best segmentation, preferring the longer last piece on ties.

        A character that no piece covers becomes its own piece. Search state is reused for the prefix shared with
        the previous text, so sorted input is fastest.
        """
        prefix_length = 0
        for character, cached_character in zip(text, self._searched):
            if character != cached_character:
                break
            prefix_length += 1
        del (
            self._states[prefix_length + 1 :],
            self._best[prefix_length + 1 :],
            self._last[prefix_length + 1 :],
        )
        self._advance(text[prefix_length:])
        self._searched = text

        path, end, last_pieces = [], len(text), self._last
        while end:
            path.append(last_pieces[end])
            end -= len(last_pieces[end])
        return path[::-1]

    def _advance(self, characters: str) -> None:
        """Extend the Viterbi search, choosing the best-scoring piece along the output links at each position."""
        automaton = self._automaton
        score_step = self._step
        states = self._states
        best_scores = self._best
        last_pieces = self._last
        transitions = automaton.moves
        failure_links = automaton.fallback
        output_links = automaton.output
        pieces = automaton.piece
        state = states[-1]
        for character in characters:
            while state and character not in transitions[state]:
                state = failure_links[state]
            state = transitions[state].get(character, 0)
            best_score, best_piece = -inf, character
            match = state if pieces[state] else output_links[state]
            # Step scores are never positive, so stop early once a path scores 0.
            while match and best_score < 0:
                piece = pieces[match]
                start = -len(piece)
                score = best_scores[start] + score_step(last_pieces[start], piece)
                if score > best_score:
                    best_score, best_piece = score, piece
                match = output_links[match]
            if (
                best_score < 0
                and character not in self._scores
                and (score := best_scores[-1] + score_step(last_pieces[-1], character))
                > best_score
            ):
                best_score, best_piece = score, character
            states.append(state)
            best_scores.append(best_score)
            last_pieces.append(best_piece)
