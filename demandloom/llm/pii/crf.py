"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A labelling splits the tokens into segments: entities of bounded length, and single tokens outside
any entity. Its score is the sum of the entity feature weights and the label transition weights, so
dynamic programming over segment end positions predicts entity boundaries and kinds jointly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from demandloom.llm.batches import factorize
from demandloom.llm.pii.segments import MAX_TOKENS, CandidateSegments

Span = tuple[str, int, int]
Example = tuple[str, Sequence[Span]]

OUTSIDE_LABEL = 0
_WEIGHT_TABLE_SIZE = 1 << 17
_TOKEN_BATCH_SIZE = 1 << 12
_TRAINING_BATCH_SIZE = 100
_LEARNING_RATE = 0.6
# Well above the float32 rounding error in a segment's score.
_ROUNDING_TOLERANCE = 0.01

_log = logging.getLogger(__name__)


class SpanModel(NamedTuple):
    """CRF parameters, whose size depends only on the number of entity kinds.

    Label 0 is the outside label, and label i is ``kinds[i - 1]``.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def decode(texts: Sequence[str], model: SpanModel) -> list[list[Span]]:
    """Run Viterbi decoding and return each text's entities as (kind, start, end) in code points."""
    candidates = CandidateSegments(texts)
    _prune_candidates(candidates, model)
    tokens = candidates.tokens
    covered = candidates.covered
    depth = candidates.depth
    shape = len(covered) + 1, len(model.transitions)
    entry_scores = np.tile(model.transitions[OUTSIDE_LABEL], (shape[0], 1))
    best_length, best_prev_label = np.zeros((2, *shape), np.int8)
    has_next = np.append(depth[1:] > 0, False)
    depth_order = np.argsort(depth, kind="stable")
    for start in range(0, len(covered), _TOKEN_BATCH_SIZE):
        batch = depth_order[start : start + _TOKEN_BATCH_SIZE]
        row, length = candidates.ending_at(covered[batch])
        features = candidates.features(covered[batch][row], length, len(model.weights))
        scores = _score_segments(model.weights, features, row, length, len(batch))
        for level in _iter_depth_slices(depth[batch]):
            ends = batch[level]
            path_scores = entry_scores[_get_segment_starts(ends)] + scores[level]
            best_length[ends] = path_scores.argmax(axis=1) + 1
            next_scores = (
                path_scores.max(axis=1)[has_next[ends], :, None] + model.transitions
            )
            next_idx = ends[has_next[ends]] + 1
            entry_scores[next_idx], best_prev_label[next_idx] = next_scores.max(
                axis=1
            ), next_scores.argmax(axis=1)

    spans_by_text = [[] for _ in texts]
    last = np.flatnonzero(~has_next[: len(covered)])
    label = np.full(len(last), OUTSIDE_LABEL)
    while len(last):
        first = last + 1 - best_length[last, label]
        starts, ends = tokens.start[covered[first]], tokens.end[covered[last]]
        for i in np.flatnonzero(label):
            text_idx = np.searchsorted(tokens.text_starts, starts[i], "right") - 1
            start, end = (
                int(offset - tokens.text_starts[text_idx])
                for offset in (starts[i], ends[i])
            )
            spans_by_text[text_idx].append((model.kinds[label[i] - 1], start, end))
        has_prev = depth[first] > 0
        last = first[has_prev] - 1
        label = best_prev_label[first[has_prev], label[has_prev]]
    return spans_by_text


def train(
    examples: Sequence[Example], kinds: Sequence[str], epochs: int = 2
) -> SpanModel:
    """Train a model by maximizing conditional likelihood with AdaGrad, without shuffling.

    A span cannot be represented if it exceeds ``MAX_TOKENS`` tokens, contains a line break, is not
    aligned to token boundaries, or overlaps an earlier span. Such spans get the outside label, and
    a warning reports their count and the locations of the first ten.
    """
    n_labels = len(kinds) + 1
    model = SpanModel(
        tuple(kinds),
        np.zeros((_WEIGHT_TABLE_SIZE, n_labels)),
        np.zeros((n_labels,) * 2),
    )
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    training_batches = [
        _TrainingBatch(examples[start : start + _TRAINING_BATCH_SIZE], model.kinds)
        for start in range(0, len(examples), _TRAINING_BATCH_SIZE)
    ]
    skipped_spans = [
        (batch_idx * _TRAINING_BATCH_SIZE + example_idx, *span)
        for batch_idx, batch in enumerate(training_batches)
        for example_idx, span in batch.lost
    ]
    if skipped_spans:
        _log.warning(
            "%d labelled spans cannot be represented and count as outside. "
            "The first, as example, kind, start and end: %s",
            len(skipped_spans),
            skipped_spans[:10],
        )
    for batch in training_batches * epochs:
        weight_grad, transition_grad = batch.gradient(model)
        weight_grad_sq_sum[batch.used] += weight_grad**2
        transition_grad_sq_sum += transition_grad**2
        scaled_grad = weight_grad / np.sqrt(weight_grad_sq_sum[batch.used])
        model.weights[batch.used] += _LEARNING_RATE * scaled_grad
        model.transitions[:] += (
            _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq_sum)
        )
    return model._replace(weights=model.weights.astype(np.float32))


class _TrainingBatch:
    """A mini-batch with precomputed candidate features and gold segment and transition counts."""

    def __init__(self, examples: Sequence[Example], kinds: tuple[str, ...]):
        candidates = CandidateSegments([text for text, _ in examples])
        tokens = candidates.tokens
        covered = candidates.covered
        self.depth = candidates.depth
        self.row, self.length = candidates.ending_at(covered)
        last = covered[self.row]
        features = candidates.features(last, self.length, _WEIGHT_TABLE_SIZE)
        is_used = np.bincount(features.ravel()) > 0
        self.used = np.flatnonzero(is_used)
        local_ids = (np.cumsum(is_used) - 1).astype(np.min_scalar_type(len(self.used)))
        self.features = local_ids[features]

        bounds = zip(
            tokens.start[last + 1 - self.length].tolist(), tokens.end[last].tolist()
        )
        index_by_bounds = {pair: segment_idx for segment_idx, pair in enumerate(bounds)}
        self.true_segments = np.zeros((len(last), len(kinds) + 1))
        labels = np.zeros(len(covered), int)
        is_start = np.ones(len(covered), bool)
        self.lost = []
        for example_idx, offset in enumerate(tokens.text_starts.tolist()):
            for kind, start, end in examples[example_idx][1]:
                if (
                    segment_idx := index_by_bounds.get((offset + start, offset + end))
                ) is not None:
                    stop = self.row[segment_idx] + 1
                    first = stop - self.length[segment_idx]
                if segment_idx is None or labels[first:stop].any():
                    self.lost.append((example_idx, (kind, start, end)))
                    continue
                labels[first:stop], is_start[first + 1 : stop] = (
                    kinds.index(kind) + 1,
                    False,
                )
                self.true_segments[segment_idx, labels[first]] = 1
        self.true_steps = np.zeros((len(kinds) + 1,) * 2)
        np.add.at(self.true_steps, (np.roll(labels, 1)[is_start], labels[is_start]), 1)

    def gradient(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for this batch's features and for the transitions.

        Each gradient is the observed minus the expected counts, computed by forward-backward.
        """
        weights = model.weights[self.used]
        n_tokens = len(self.depth)
        scores = _score_segments(
            weights, self.features, self.row, self.length, n_tokens
        )
        depth_order = np.argsort(self.depth, kind="stable")
        levels = [
            depth_order[level] for level in _iter_depth_slices(self.depth[depth_order])
        ]
        has_next = np.append(self.depth[1:] > 0, False)[:n_tokens]

        entry_scores = np.tile(model.transitions[OUTSIDE_LABEL], (n_tokens + 1, 1))
        segment_probs = np.zeros_like(scores)
        transition_probs = np.zeros((n_tokens, *model.transitions.shape))
        for ends in levels:
            exit_scores, segment_probs[ends] = _logsumexp_and_softmax(
                entry_scores[_get_segment_starts(ends)] + scores[ends]
            )
            exit_scores = exit_scores[has_next[ends]]
            ends = ends[has_next[ends]]
            entry_scores[ends + 1], transition_probs[ends] = _logsumexp_and_softmax(
                exit_scores[:, :, None] + model.transitions
            )

        # Backward pass: propagate marginals from the end of each region through the conditional
        # probabilities from the forward pass.
        entry_probs = np.zeros_like(entry_scores)
        for ends in reversed(levels):
            transition_probs[ends] *= entry_probs[ends + 1, None, :]
            exit_probs = transition_probs[ends].sum(axis=2)
            exit_probs[~has_next[ends], OUTSIDE_LABEL] = 1
            segment_probs[ends] *= exit_probs[:, None, :]
            max_length = self.depth[ends[0]] + 1
            entry_probs[_get_segment_starts(ends)[:, :max_length]] += segment_probs[
                ends, :max_length
            ]
        expected_transitions = transition_probs.sum(axis=0)
        expected_transitions[OUTSIDE_LABEL] += entry_probs[:n_tokens][
            self.depth == 0
        ].sum(axis=0)

        residuals = self.true_segments - segment_probs[self.row, self.length - 1]
        weight_grad = np.zeros_like(weights)
        for label in range(1, weight_grad.shape[1]):
            tiled_residuals = np.tile(residuals[:, label], len(self.features))
            weight_grad[:, label] = np.bincount(
                self.features.ravel(), tiled_residuals, len(weight_grad)
            )
        return weight_grad, self.true_steps - expected_transitions


def _prune_candidates(candidates: CandidateSegments, model: SpanModel) -> None:
    """Prune segments that cannot appear in any optimal labelling under this model.

    A segment's gain is its maximum score improvement over labelling its tokens as outside, across
    all pairs of adjacent labels. If the gain is negative for every kind, removing the segment
    improves any labelling. The gain decomposes into terms for the first token, the last token and
    the segment's form, each of which is computed once.
    """
    table_size = len(model.weights)
    transitions = model.transitions
    weights = model.weights[:, 1:].astype(np.float32)

    def score_features(features: np.ndarray) -> np.ndarray:
        total = weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            total += weights.take(feature_ids, axis=0)
        return total

    def max_over_kinds(scores: np.ndarray) -> np.ndarray:
        return reduce(np.maximum, scores.T, np.full(len(scores), -np.inf, np.float32))

    entry_gain = (transitions[:, 1:] - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
    exit_gain = (transitions[1:] - transitions[OUTSIDE_LABEL]).max(axis=1)
    is_break = candidates.tokens.is_break
    token_idx = np.flatnonzero(~is_break)
    line_end = np.flatnonzero(is_break)[np.cumsum(is_break)[token_idx]]
    start_scores = score_features(candidates.start_features(token_idx, table_size)) + (
        entry_gain + exit_gain
    ).astype(np.float32)
    end_scores = score_features(candidates.end_features(token_idx, table_size))

    # Segments with the same form still match after truncation, so deduplicate by form and carry
    # only one representative of each into the next, shorter length.
    form_ids = representatives = np.arange(len(token_idx))
    shortest = np.ones(len(is_break), np.int64)
    longest = np.zeros(len(is_break), np.int64)
    lengths = range(candidates.longest.max(initial=0), 0, -1)
    for length in lengths:
        if length in (lengths[0], 1):
            head_scores = start_scores + score_features(
                candidates.head_features(token_idx, np.array([length == 1]), table_size)
            )
            tail_scores = end_scores + score_features(
                candidates.tail_features(token_idx, np.array([length == 1]), table_size)
            )
            best_head = max_over_kinds(head_scores)
            best_tail = max_over_kinds(tail_scores)
        stop = np.minimum(
            token_idx[representatives] + length, line_end[representatives]
        )
        codes, unique_forms = factorize(
            candidates.forms(token_idx[representatives], stop)
        )
        next_representatives = np.zeros(len(unique_forms), np.int64)
        next_representatives[codes] = representatives
        form_ids = codes.astype(np.int64)[form_ids]
        representatives = next_representatives

        valid_forms = np.flatnonzero(
            token_idx[representatives] + length <= line_end[representatives]
        )
        first = token_idx[representatives[valid_forms]]
        form_scores = np.full(
            (len(representatives), weights.shape[1]), -np.inf, np.float32
        )
        form_scores[valid_forms] = score_features(
            candidates.form_features(first, first + length, table_size)
        )

        n_starts = len(token_idx) - length + 1
        threshold = (
            float((length - 1) * transitions[OUTSIDE_LABEL, OUTSIDE_LABEL])
            - _ROUNDING_TOLERANCE
        )
        upper_bound = (
            best_head[:n_starts]
            + best_tail[length - 1 :]
            + max_over_kinds(form_scores)[form_ids[:n_starts]]
        )
        viable_idx = np.flatnonzero(upper_bound >= threshold)
        gains = (
            head_scores[viable_idx]
            + tail_scores[viable_idx + length - 1]
            + form_scores[form_ids[viable_idx]]
        )
        last = token_idx[viable_idx[max_over_kinds(gains) >= threshold]] + length - 1
        shortest[last], longest[last] = length, np.maximum(longest[last], length)
    candidates.restrict(shortest, longest)


def _score_segments(
    weights: np.ndarray,
    features: np.ndarray,
    row: np.ndarray,
    length: np.ndarray,
    n_tokens: int,
) -> np.ndarray:
    """Return scores indexed by last token, length and label. A single outside token scores 0."""
    scores = np.full((n_tokens, MAX_TOKENS, weights.shape[1]), -1e9, np.float32)
    scores[row, length - 1, 1:] = sum(
        weights.take(feature_ids, axis=0) for feature_ids in features
    )[:, 1:]
    scores[:, 0, OUTSIDE_LABEL] = 0
    return scores


def _get_segment_starts(ends: np.ndarray) -> np.ndarray:
    """Return the first token index for each end position and segment length.

    Negative indices are clipped to 0. Invalid lengths score too low to affect the result.
    """
    return np.maximum(ends[:, None] - np.arange(MAX_TOKENS), 0)


def _iter_depth_slices(sorted_depths: np.ndarray) -> Iterator[slice]:
    boundaries = [
        *np.flatnonzero(np.diff(sorted_depths, prepend=-1)),
        len(sorted_depths),
    ]
    return map(slice, boundaries, boundaries[1:])


def _logsumexp_and_softmax(log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute log-sum-exp and softmax along axis 1."""
    max_log_weight = log_weights.max(axis=1, keepdims=True)
    weights = np.exp(np.maximum(log_weights - max_log_weight, -60).astype(np.float32))
    total = weights.sum(axis=1, keepdims=True)
    return (max_log_weight + np.log(total))[:, 0], weights / total
