"""Sample segmentations from a SentencePiece lattice by forward filtering and backward sampling.

The lattice has a node at each byte boundary and an edge for each matching piece. The forward pass
sums the weights of all paths into each node. Backtracking from the end and choosing each edge in
proportion to its contribution then samples a full path with its exact probability (Kudo, 2018).
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from demandloom.llm import batches

# SentencePiece's space marker. It is mapped to a real space so the marker itself can be encoded.
_SPACE_MARKER = "\u2581"
_DRAW_BITS = 30
_NODE_BATCH_SIZE = 1 << 13
_NONE = -1


class PieceVocabulary(NamedTuple):
    """An array-backed vocabulary. Trie edge i, keyed ``parent * 256 + byte``, leads to node i + 1."""

    surfaces: pa.Array
    log_weights: np.ndarray
    trie_edges: pd.Index
    piece_at_node: np.ndarray
    byte_pieces: np.ndarray
    inner_pairs: np.ndarray


class Lattice(NamedTuple):
    """Edges grouped by end node, longest first. Node i + 1 follows byte i."""

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray


def load_piece_vocabulary(model_proto: bytes) -> PieceVocabulary:
    """Load the vocabulary from a serialized SentencePiece model with byte fallback.

    Unigram scores are log-probabilities. BPE scores only rank the pieces in id order, so their
    probabilities are derived from Zipf's law instead.
    """
    model = SentencePieceProcessor(model_proto=model_proto)
    ids = range(model.get_piece_size())
    byte_pieces = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    if not all(map(model.is_byte, byte_pieces.tolist())):
        raise ValueError(
            "A model without byte fallback cannot encode every text losslessly"
        )
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [i for i in ids if not any(check(i) for check in reserved_checks)]

    surfaces = [b""] * len(ids)
    edges = {}
    piece_at_node = {}
    inner_pairs = np.zeros((256, 256), bool)
    inner_pairs[:, 0x80:0xC0] = True
    for byte, piece in enumerate(byte_pieces):
        surfaces[piece] = bytes([byte])
    for piece in normal_ids:
        surface = surfaces[piece] = (
            model.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
        )
        node = 0
        for byte in surface:
            node = edges.setdefault(node * 256 + byte, len(edges) + 1)
        piece_at_node[node] = piece
        inner_pairs[list(surface[:-1]), list(surface[1:])] = True

    scores = np.array([model.get_score(piece) for piece in normal_ids])
    if np.array_equal(scores, np.round(scores)):
        inverse_rank = 1 / np.arange(1, len(scores) + 1)
        scores = np.log(inverse_rank / inverse_rank.sum())
    log_weights = np.full(len(ids), scores.min())
    log_weights[normal_ids] = scores
    node_piece_ids = np.array(
        [piece_at_node.get(node, _NONE) for node in range(len(edges) + 1)]
    )
    trie = pd.Index(list(edges))
    return PieceVocabulary(
        pa.array(surfaces),
        log_weights,
        trie,
        node_piece_ids,
        byte_pieces,
        inner_pairs.ravel(),
    )


def sample_pieces(
    texts: pa.Array, seeds: np.ndarray, vocab: PieceVocabulary, alpha: float
) -> pa.Array:
    """Sample one list of piece ids per text, with probability proportional to P(path) ** alpha.

    If two adjacent bytes never occur together in a piece, every path has a boundary between them.
    Texts are split there, and the forward pass runs once per distinct segment. Each occurrence is
    sampled independently, with random numbers that depend only on the text's seed and the position
    within that text.
    """
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = batches.to_utf8_buffers(
        pc.binary_join_element_wise(prefix, texts.cast(pa.string()), "")
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocab.inner_pairs[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_ids, unique_segments = batches.factorize(
        batches.to_binary_array(data, boundaries)
    )
    segment_data, segment_offsets = batches.to_utf8_buffers(unique_segments)
    lattice = _build_lattice(segment_data, segment_offsets, vocab)
    thresholds = _forward_pass(lattice, segment_offsets, alpha * vocab.log_weights)

    segments_per_text = np.diff(np.searchsorted(boundaries, offsets))
    rng_offsets = np.repeat(
        batches.splitmix64(seeds).view(np.int64) - offsets[:-1], segments_per_text
    )
    piece_ending_at = np.full(len(data) + 1, _NONE, np.int32)
    node = segment_offsets[segment_ids + 1]
    position = boundaries[1:]
    stop = boundaries[:-1]
    while len(node):
        draw = (batches.splitmix64(rng_offsets + position) >> (64 - _DRAW_BITS)).view(
            np.int64
        )
        edge = lattice.first_edge[node]
        pending = np.flatnonzero(draw >= thresholds[edge])
        while len(pending):
            edge[pending] += 1
            pending = pending[draw[pending] >= thresholds[edge[pending]]]
        piece_ending_at[position], length = lattice.piece[edge], lattice.length[edge]
        node, position = node - length, position - length
        active = np.flatnonzero(position > stop)
        node = node[active]
        position = position[active]
        stop = stop[active]
        rng_offsets = rng_offsets[active]
    ends = np.flatnonzero(piece_ending_at != _NONE)
    return pa.ListArray.from_arrays(
        np.searchsorted(ends, offsets, "right"), piece_ending_at[ends]
    )


def piece_ids_to_bytes(id_lists: pa.Array, vocab: PieceVocabulary) -> pa.Array:
    """Decode lists of valid piece ids to bytes, removing the leading space added by encoding."""
    data, piece_offsets = batches.to_utf8_buffers(
        vocab.surfaces.take(id_lists.flatten())
    )
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    decoded = batches.to_binary_array(
        data, piece_offsets[batches.lengths_to_offsets(lengths)]
    )
    trimmed = pc.binary_replace_slice(decoded, 0, 1, "")
    return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)


def _build_lattice(
    data: np.ndarray, offsets: np.ndarray, vocab: PieceVocabulary
) -> Lattice:
    """Traverse the trie from all characters at once, using byte fallback for unknown characters."""
    start = char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_width = np.zeros(len(data), np.int8)
    char_width[char_starts] = np.diff(char_starts, append=len(data))
    is_piece = np.zeros(len(data), bool)
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets))[start] - start
    node, matches = np.zeros(len(start), np.int64), []
    while len(start):
        length = len(matches) + 1
        node = vocab.trie_edges.get_indexer(node * 256 + data[start + length - 1]) + 1
        piece = vocab.piece_at_node[node]
        match_starts = start[piece != _NONE]
        matches.append((length, match_starts + length, piece[piece != _NONE]))
        is_piece[match_starts[char_width[match_starts] == length]] = True
        active = np.flatnonzero((node > 0) & (remaining_bytes > length))
        start = start[active]
        node = node[active]
        remaining_bytes = remaining_bytes[active]
    unknown_starts = char_starts[~is_piece[char_starts]]
    fallback_positions = batches.concat_ranges(
        unknown_starts, char_width[unknown_starts]
    )
    matches = [
        *reversed(matches),
        (1, fallback_positions + 1, vocab.byte_pieces[data[fallback_positions]]),
    ]

    ends = np.concatenate([ends for _, ends, _ in matches])
    first_edge = batches.lengths_to_offsets(np.bincount(ends, minlength=len(data) + 1))
    lattice = Lattice(
        first_edge, np.zeros(len(ends), np.int32), np.zeros(len(ends), np.int16)
    )
    next_slot = first_edge.copy()
    for length, ends, piece in matches:
        slots = next_slot[ends]
        lattice.piece[slots], lattice.length[slots], next_slot[ends] = (
            piece,
            length,
            slots + 1,
        )
    return lattice


def _forward_pass(
    lattice: Lattice, offsets: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Return per-edge sampling thresholds: the scaled CDF over each node's incoming edges."""
    in_degree = np.diff(lattice.first_edge)
    depth = batches.concat_ranges(1, np.diff(offsets))
    depth = depth.astype(np.min_scalar_type(depth.max(initial=0)))
    nodes = np.flatnonzero(in_degree)
    nodes = nodes[np.argsort(depth[nodes - 1], kind="stable")]
    log_sums = np.zeros(len(in_degree))
    thresholds = np.zeros(len(lattice.piece), np.int32)
    for start in range(0, len(nodes), _NODE_BATCH_SIZE):
        batch_nodes = nodes[start : start + _NODE_BATCH_SIZE]
        counts = in_degree[batch_nodes]
        depths = depth[batch_nodes - 1]
        edges = batches.concat_ranges(lattice.first_edge[batch_nodes], counts)
        bounds = batches.lengths_to_offsets(counts)
        length = lattice.length[edges]
        edge_log_weights = log_weights[lattice.piece[edges]]
        targets = batches.offsets_to_row_indices(bounds)
        # A segment starts where the previous one ends, so its first edges use node 0 as their source.
        sources = (batch_nodes[targets] - length) * (length != depths[targets])
        # Compute log-sum-exp in one step for all nodes at the same depth within their segments.
        max_scores = np.full(len(batch_nodes), -np.inf)
        edge_probs = np.empty(len(edges))
        for first, stop in pairwise(
            np.flatnonzero(np.diff(depths, prepend=0, append=0)).tolist()
        ):
            level = slice(bounds[first], bounds[stop])
            level_targets = targets[level]
            scores = edge_log_weights[level] + log_sums[sources[level]]
            np.maximum.at(max_scores, level_targets, scores)
            scaled = np.exp(scores - max_scores[level_targets])
            totals = np.bincount(level_targets - first, scaled)
            log_sums[batch_nodes[first:stop]] = max_scores[first:stop] + np.log(totals)
            edge_probs[level] = scaled / totals[level_targets - first]
        cumulative = batches.lengths_to_offsets(
            (edge_probs * 2.0**_DRAW_BITS).astype(np.int64)
        )
        cdf = cumulative[1:] - np.repeat(cumulative[bounds[:-1]], counts)
        cdf[bounds[1:] - 1] = 1 << _DRAW_BITS
        thresholds[edges] = cdf
    return thresholds
