"""Lattice of all possible subword segmentations of a batch of words (Kudo, 2018)."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.arrays import counts_to_offsets, ranges
from shelfcast.llm.blocks import TextBlock

# Words are encoded with a leading space. End of text is encoded as a word consisting of this
# single byte, which never occurs in valid UTF-8.
END_PIECE = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 subword pieces stored in a trie, with their natural log probabilities.

    Node 0 is the root. ``steps[n - 1]`` is the transition into node n, encoded as
    ``parent * 256 + byte``. ``node_pieces[n]`` is the ID of the piece ending there, or -1 if none.
    """

    log_probs: np.ndarray
    steps: np.ndarray
    node_pieces: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[bytes, float]) -> "Vocabulary":
        """Build a normalized vocabulary, adding missing bytes at minimum weight to cover any input."""
        min_weight = min(weights.values())
        weights = {**{bytes([byte]): min_weight for byte in range(256)}, **weights}
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = nodes.setdefault(node * 256 + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        node_pieces = np.full(len(nodes) + 1, -1, np.int32)
        node_pieces[terminal_nodes] = np.arange(len(terminal_nodes))
        piece_weights = np.array(list(weights.values()))
        return cls(
            np.log(piece_weights / piece_weights.sum()),
            np.array(list(nodes), np.int32),
            node_pieces,
        )

    @cached_property
    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-node row offsets and a flat transition table, 256 entries per row. Leaves share a row."""
        internal_nodes = np.unique(self.steps // 256)
        row_offsets = np.full(len(self.node_pieces), 256 * len(internal_nodes))
        row_offsets[internal_nodes] = 256 * np.arange(len(internal_nodes))
        children = np.zeros(256 * (len(internal_nodes) + 1), np.int32)
        children[row_offsets[self.steps // 256] + self.steps % 256] = 1 + np.arange(
            len(self.steps)
        )
        return row_offsets, children

    def find_pieces(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and ID of every piece matching at ``starts`` within ``max_lengths``."""
        row_offsets, children = self._transitions
        matches = []
        nodes = np.zeros(len(starts), np.int32)
        length = 0
        while len(starts):
            nodes = children[row_offsets[nodes] + data[starts + length]]
            length += 1
            pieces = self.node_pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((starts[matched], starts[matched] + length, pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (max_lengths > length))
            starts = starts[active]
            max_lengths = max_lengths[active]
            nodes = nodes[active]
        return tuple(map(np.concatenate, zip(*matches)))


def read_sentencepiece(model_file: str) -> Vocabulary:
    """Load a vocabulary from the pieces and scores of a SentencePiece model.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so
    they are converted to probabilities using Zipf's law. Fallback bytes get the minimum weight and
    the end-of-text piece gets the maximum.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        piece_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    else:
        piece_weights = np.exp(scores)
    weights = defaultdict(float, {END_PIECE: piece_weights.max()})
    for piece, weight in zip(model.id_to_piece(ids), piece_weights):
        weights[piece.replace("▁", " ").encode()] += weight
    return Vocabulary.of(weights)


class Lattice:
    """Segmentation graph with a node at each byte boundary and an edge for each matching piece.

    Edges are grouped into layers by their start offset within the word, so each dynamic programming
    step is vectorized across all words. The empty word represents end of text.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        block = TextBlock.of(words)
        lengths = np.diff(block.offsets) + 1
        node_offsets = counts_to_offsets(lengths + 1)
        self.firsts = node_offsets[:-1]
        self.lasts = node_offsets[1:] - 1
        self.size = node_offsets[-1]
        data = np.zeros(self.size, np.uint8)
        data[self.firsts] = np.where(lengths > 1, ord(" "), ord(END_PIECE))
        data[ranges(self.firsts + 1, lengths - 1)] = np.frombuffer(block.data, np.uint8)

        starts = ranges(self.firsts, lengths)
        edges = vocabulary.find_pieces(
            data, starts, np.repeat(self.lasts, lengths) - starts
        )
        self.word_of = np.repeat(np.arange(len(lengths)), lengths + 1)
        depth = edges[0] - self.firsts[self.word_of[edges[0]]]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        self.sources, self.targets, self.pieces = (values[order] for values in edges)
        self.layers = counts_to_offsets(np.bincount(depth))
        self.weights = vocabulary.log_probs[self.pieces]
        self.vocabulary_size = len(vocabulary.log_probs)

    def _path_sums(self, backward: bool = False) -> np.ndarray:
        """Compute each node's forward or backward log probability, summed over all paths."""
        origins = self.firsts
        sources = self.sources
        targets = self.targets
        layers = self.layers
        if backward:
            origins, sources, targets, layers = (
                self.lasts,
                targets,
                sources,
                layers[::-1],
            )
        log_sums = np.full(self.size, -np.inf)
        log_sums[origins] = 0
        for bounds in pairwise(layers):
            layer = slice(*sorted(bounds))
            np.logaddexp.at(
                log_sums, targets[layer], log_sums[sources[layer]] + self.weights[layer]
            )
        return log_sums

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over all segmentations."""
        return self._path_sums()[self.lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        forward = self._path_sums()
        backward = self._path_sums(backward=True)
        word_ids = self.word_of[self.sources]
        edge_log_probs = forward[self.sources] + self.weights + backward[self.targets]
        edge_counts = (
            np.exp(edge_log_probs - forward[self.lasts][word_ids])
            * word_counts[word_ids]
        )
        return np.bincount(self.pieces, edge_counts, self.vocabulary_size)
