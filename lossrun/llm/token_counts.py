"""Count WordPiece tokens in linear time, without materializing the tokens.

Greedy longest-match tokenization backtracks after every piece. The automaton of Song et al. (2021)
avoids this: when the vocabulary trie has no matching edge, a failure link points to the node for
the unmatched suffix, and the number of pieces emitted by that transition is precomputed.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from lossrun.llm.batches import BATCH_BYTES, Columns, with_arrow_columns, sanitize_utf8
from lossrun.llm.vocabularies import WORD_START, get_normal_piece_ids
from lossrun.llm.words import split_words

CONTINUATION_PREFIX = "##"

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_LINK = -1


class LongestMatchAutomaton:
    """Two tries with failure links: one for word-initial pieces, one for ``##`` continuations."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._links = [_NO_LINK] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for char, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _CONTINUATION_ROOT, 1
                else:
                    self._links[node], self._pops[node] = self._fail(parent, char)
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of longest-match pieces in ``word``, or 0 if it can't be tokenized."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, num_pieces = _WORD_ROOT, 0
        for char in word:
            while char not in edges[node]:
                num_pieces += pops[node]
                node = links[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][char]
        while node != _CONTINUATION_ROOT:
            num_pieces += pops[node]
            node = links[node]
            if node == _NO_LINK:
                return 0
        return num_pieces

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for char in piece[len(CONTINUATION_PREFIX) * is_continuation :]:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail(self, parent: int, char: str) -> tuple[int, int]:
        """Compute a non-terminal node's failure link and pop count from shallower nodes."""
        node = self._links[parent]
        pop_count = self._pops[parent]
        while node != _NO_LINK and char not in self._edges[node]:
            node, pop_count = self._links[node], pop_count + self._pops[node]
        return (
            (_NO_LINK, 0) if node == _NO_LINK else (self._edges[node][char], pop_count)
        )


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece pieces with the word-start marker become word-initial pieces, and the rest become
    continuations. Single characters can be both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    pieces = get_normal_piece_ids(SentencePieceProcessor(model_file=path))
    initial_pieces = [piece[1:] for piece in pieces if piece[0] == WORD_START]
    continuation_pieces = [piece for piece in pieces if piece[0] != WORD_START]
    return [
        *(
            piece
            for piece in initial_pieces
            if piece and not piece.startswith((WORD_START, CONTINUATION_PREFIX))
        ),
        *(piece for piece in continuation_pieces if len(piece) == 1),
        *(CONTINUATION_PREFIX + piece for piece in continuation_pieces),
    ]


def count_tokens(docs_df: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each ``text``, without a shuffle.

    Words are split on ASCII whitespace. A word that can't be tokenized counts as one unknown token.
    There is no limit on word or text length, and null or empty text has counts of 0. The longest
    match is unique, so there are no ties and duplicate rows get the same counts. Other columns pass
    through unchanged, nulls included, unless they share a name with an added column. Empty input
    returns an empty DataFrame.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_pieces(texts: pa.Array) -> Columns:
        words = split_words(texts)
        counts = np.fromiter(
            map(automaton.count, words.vocabulary.to_pylist()), np.int64
        )
        return {
            "n_words": np.diff(words.offsets),
            "n_tokens": words.totals(np.maximum(counts, 1)),
            "n_unknown": words.totals(counts == 0),
        }

    schema = "n_words long, n_tokens long, n_unknown long"
    return with_arrow_columns(
        docs_df, count_pieces, schema, sanitize_utf8(), slice_bytes=2 * BATCH_BYTES
    )
