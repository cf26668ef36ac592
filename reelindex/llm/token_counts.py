"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenization backtracks whenever a longer piece fails to match. This automaton avoids that: each
node of the vocabulary trie stores a failure link and the number of tokens popped when following it; see Song et al.,
"Fast WordPiece Tokenization" (2021). Only these counts are stored, so each word takes one step per byte.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from reelindex.llm.arrays import group_sums, run_offsets
from reelindex.llm.corpus import select_id_and_text
from reelindex.llm.tasks import Columns, map_texts
from reelindex.llm.texts import Spans, Texts
from reelindex.runtime import ensure_parallelism

CONTINUATION = "##"
# The dead state for words that can't be tokenized, and the trie roots for word-initial and continuation pieces.
_DEAD, _START, _CONTINUE = range(3)
# With this many unfinished words or fewer in a batch, a plain loop is faster than one NumPy call per byte.
_FEW_WORDS = 4


def sentencepiece_vocabulary(model_path: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece notation. Single characters may appear anywhere in a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    initial_pieces = [
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    ]
    return [
        piece
        for piece in initial_pieces + [CONTINUATION + piece for piece in pieces]
        if piece and "▁" not in piece
    ]


@dataclass(frozen=True)
class PieceAutomaton:
    """A trie over the UTF-8 bytes of a vocabulary, with nodes numbered in breadth-first order.

    parent, label, depth: each node's parent, incoming edge label and depth
    failure: the node where matching resumes if the next byte has no edge
    popped: the number of tokens emitted when the failure link is followed
    """

    parent: np.ndarray
    label: np.ndarray
    depth: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    @classmethod
    def build(cls, vocabulary: Iterable[str]) -> "PieceAutomaton":
        """Build the automaton from a vocabulary. Pieces prefixed with ``##`` continue a word; all others start one."""
        pieces = {
            (
                _CONTINUE if piece.startswith(CONTINUATION) else _START,
                piece.removeprefix(CONTINUATION).encode(),
            )
            for piece in vocabulary
        }
        prefixes = {
            (root, text[:size])
            for root, text in pieces
            for size in range(1, len(text) + 1)
        }
        nodes = {(root, b""): root for root in (_DEAD, _START, _CONTINUE)}
        parent, label, depth, failure, popped = ([0] * len(nodes) for _ in range(5))
        edges = {}
        for root, text in sorted(prefixes, key=lambda prefix: (len(prefix[1]), prefix)):
            parent_node = nodes[root, text[:-1]]
            byte = text[-1]
            edges[parent_node, byte] = nodes[root, text] = len(nodes)
            if (root, text) in pieces:
                link, pop_count = _CONTINUE, 1
            else:
                link = failure[parent_node]
                pop_count = popped[parent_node]
                while link != _DEAD and (link, byte) not in edges:
                    link, pop_count = failure[link], pop_count + popped[link]
                link = edges.get((link, byte), _DEAD)
            parent.append(parent_node)
            label.append(byte)
            depth.append(len(text))
            failure.append(link)
            popped.append(pop_count)
        return cls(
            *(
                np.array(column, np.int32)
                for column in (parent, label, depth, failure, popped)
            )
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Precompute the transition tables by resolving all chains of failure links.

        Returns the table column for each byte, the next node and pop count for each node and column, and the final
        pop count for a word that ends at each node. The final count is negative for non-accepting nodes.
        """
        alphabet = np.unique(self.label[self.depth > 0])
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = np.arange(1, len(alphabet) + 1)
        transitions = np.full(
            (len(self.parent), len(alphabet) + 1),
            _DEAD,
            np.min_scalar_type(len(self.parent)),
        )
        pops = np.zeros(transitions.shape, np.min_scalar_type(self.depth.max()))
        final_pops = np.full(len(self.parent), -1 - self.depth.max())
        final_pops[_CONTINUE] = 0
        for start, stop in pairwise(run_offsets(self.depth)):
            level = slice(start, stop)
            children = np.flatnonzero(self.depth == self.depth[start] + 1)
            if start:
                links = self.failure[level]
                transitions[level] = transitions[links]
                pops[level] = pops[links] + self.popped[level, None].astype(pops.dtype)
                final_pops[level] = final_pops[links] + self.popped[level]
            edges = self.parent[children], byte_to_column[self.label[children]]
            transitions[edges], pops[edges] = children, 0
        return byte_to_column, transitions, pops, final_pops

    def count(self, texts: Texts, words: Spans) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if it can't be tokenized. Vectorized across words."""
        byte_to_column, transitions, pops, final_pops = self._tables
        nodes = np.full(len(words.starts), _START)
        counts = np.zeros(len(words.starts), np.int64)
        active = np.arange(len(nodes))
        positions = words.starts
        while len(active) > _FEW_WORDS:
            flat_idx = nodes[active] * transitions.shape[1] + byte_to_column.take(
                texts.data.take(positions)
            )
            nodes[active] = transitions.take(flat_idx)
            counts[active] += pops.take(flat_idx)
            unfinished = np.flatnonzero(positions + 1 < words.stops[active])
            active = active[unfinished]
            positions = positions[unfinished] + 1
        for word_idx, start in zip(active, positions, strict=True):
            node = int(nodes[word_idx])
            count = int(counts[word_idx])
            for column in byte_to_column[
                texts.data[start : words.stops[word_idx]]
            ].tolist():
                node, count = transitions.item(node, column), count + pops.item(
                    node, column
                )
            nodes[word_idx], counts[word_idx] = node, count
        return np.where(final_pops[nodes] >= 0, counts + final_pops[nodes], 0)


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return doc_id, n_words, n_tokens and n_unknown for each input row, without a shuffle.

    Texts are split into words on ASCII whitespace, with no normalization. A word that greedy matching can't tokenize
    is unknown and counts as one token. Words and texts are never truncated. Null or blank texts have counts of 0.
    Duplicate rows and rows with a null id are counted like any other, and empty input gives an empty result. The
    longest match is unique, so no tie-breaking is needed. Other columns are ignored, whatever their names.
    """

    def count_batch(texts: Texts, _: pa.RecordBatch) -> Columns:
        words = texts.words()
        piece_counts = automaton.count(texts, words)
        return [
            words.counts,
            group_sums(np.maximum(piece_counts, 1), words.offsets),
            group_sums(piece_counts == 0, words.offsets),
        ]

    output_ddl = "n_words long, n_tokens long, n_unknown long"
    return map_texts(
        ensure_parallelism(select_id_and_text(documents)),
        count_batch,
        output_ddl,
        keep=["doc_id"],
    )
