"""A linear-chain conditional random field over BIO span tags (Lafferty, McCallum and Pereira, 2001).

Tag 0 is outside any span. A span of type k begins with tag 2k + 1 and continues with tag 2k + 2.
"""

import numpy as np

from reelindex.llm.arrays import run_offsets

OUTSIDE = 0
# Allows for rounding error when scores are summed in float32.
_TOLERANCE = 0.01


def begin_tag(span_type: np.ndarray | int) -> np.ndarray | int:
    return 2 * span_type + 1


def constrain_transitions(transitions: np.ndarray) -> np.ndarray:
    """Return the (from tag, to tag) transition scores with invalid BIO transitions set to -inf."""
    from_tag, to_tag = np.indices(transitions.shape)
    is_inside = (to_tag != OUTSIDE) & (to_tag % 2 == 0)
    return np.where(
        is_inside & (from_tag != to_tag) & (from_tag != to_tag - 1),
        -np.inf,
        transitions.astype(np.float64),
    )


def likelihood_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute gradients of the negative log-likelihood of ``tags`` (step, sequence) using forward-backward.

    ``scores`` has shape (step, tag, sequence). Sequences are windows of longer texts, so any tag may start or end one.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(constrain_transitions(transitions))
    alpha = emissions.copy()
    beta = np.ones_like(emissions)
    for step in range(len(scores)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scale = alpha[step].sum(axis=0)
        alpha[step] /= scale
        emissions[step] /= scale
    for step in range(len(scores) - 1, 0, -1):
        emissions[step] *= beta[step]
        np.matmul(exp_transitions, emissions[step], out=beta[step - 1])

    d_scores = alpha * beta - (
        tags[:, None] == np.arange(len(exp_transitions))[:, None]
    )
    observed = np.bincount(
        (tags[:-1].astype(np.intp) * len(exp_transitions) + tags[1:]).ravel(),
        minlength=exp_transitions.size,
    )
    expected = exp_transitions * (alpha[:-1] @ emissions[1:].transpose(0, 2, 1)).sum(
        axis=0
    )
    return d_scores.astype(scores.dtype), (
        expected - observed.reshape(exp_transitions.shape)
    ).astype(transitions.dtype)


def _span_candidate_mask(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the best path may have a tag other than ``OUTSIDE``.

    Any run of span tags on the best path must score higher than tagging it ``OUTSIDE``. A position is therefore a
    candidate only if it lies in an interval where an upper bound on that gain is positive.
    """
    relative_transitions = (transitions - transitions[OUTSIDE, OUTSIDE]).astype(
        scores.dtype
    )

    def compute_max_gains(tags: slice, entry_scores: np.ndarray) -> np.ndarray:
        max_gains = [
            (row[tags] + entry_scores[tags, None]).max(axis=0) - row[OUTSIDE]
            for row in scores
        ]
        return np.array(max_gains).ravel("F")

    prefix_sums = np.cumsum(
        compute_max_gains(slice(1, None), relative_transitions[1:].max(axis=0)),
        dtype=np.float64,
    )
    best_start_gain = np.maximum.accumulate(
        compute_max_gains(slice(1, None, 2), relative_transitions[OUTSIDE])
        - prefix_sums
    )
    return (
        best_start_gain + np.maximum.accumulate(prefix_sums[::-1])[::-1]
        > -relative_transitions[1:, OUTSIDE].max() - _TOLERANCE
    )


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, is_gap: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for one long sequence, assuming ``OUTSIDE`` before it, after it and in gaps.

    ``scores`` has shape (step, tag, stride), where strides are consecutive chunks of the sequence. Decoding is exact.
    Viterbi is vectorized over all segments that may contain a span, sorted longest first. Ties go to the smaller tag.
    """
    transitions = constrain_transitions(transitions)
    tags = np.full(len(is_gap), OUTSIDE, np.uint8)
    is_candidate = _span_candidate_mask(scores, transitions) & ~is_gap
    offsets = run_offsets(is_candidate)
    starts = offsets[:-1][is_candidate[offsets[:-1]]]
    lengths = np.diff(offsets)[is_candidate[offsets[:-1]]]
    starts = starts[np.argsort(-lengths)]
    active_counts = len(starts) - np.cumsum(np.bincount(lengths))[:-1]

    best_scores = np.full((len(starts), len(transitions)), -np.inf)
    backpointers = []
    best_scores[:, OUTSIDE] = 0
    for step, count in enumerate(active_counts):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1).astype(np.uint8))
        stride, position = np.divmod(starts[:count] + step, len(scores))
        best_scores[:count] = path_scores.max(axis=1) + scores[position, :, stride]
    current_tags = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + step] = current_tags[:count]
        current_tags[:count] = backpointers[step][
            np.arange(count), current_tags[:count]
        ]
    return tags


def tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the types, start offsets and exclusive end offsets of the spans in a tag sequence."""
    starts = np.flatnonzero(tags % 2 == 1)
    boundaries = np.append(
        np.flatnonzero((tags == OUTSIDE) | (tags % 2 == 1)), len(tags)
    )
    return (
        tags[starts] // 2,
        starts,
        boundaries[np.searchsorted(boundaries, starts, side="right")],
    )
