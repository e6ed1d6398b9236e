"""A character-level bidirectional LSTM with a CRF layer (Lample et al., 2016), small enough to tag a full corpus.

Arrays are time-major with the window axis last, so one time step over a batch of windows is one matrix product.
Gates use hard sigmoid and the activation is softsign, neither of which needs an exponential. Tags follow the BIO
scheme: tag 0 is outside any span; tags ``2k + 1`` and ``2k + 2`` begin and continue a span of kind ``k``.
"""

from typing import NamedTuple

import numpy as np

OUTSIDE_TAG = 0

# One symbol per ASCII character, plus one shared by all non-ASCII characters.
N_SYMBOLS = 129
N_FEATURES = 5

_INVALID_TRANSITION_SCORE = -30.0

# Slices selecting the outside (O), begin (B) and inside (I) tags.
_BIO_TAG_SLICES = slice(OUTSIDE_TAG, 1), slice(1, None, 2), slice(2, None, 2)


class Tagger(NamedTuple):
    embedding: np.ndarray  # axes: symbol, feature
    recurrent: (
        np.ndarray
    )  # axes: direction, (input, forget and output gates, candidate), (features, hidden units, bias)
    readout: np.ndarray  # axes: direction, tag, (hidden units, bias)
    transitions: np.ndarray  # axes: previous tag, next tag


def encode_text(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, N_SYMBOLS - 1).astype(np.uint8)


def emissions(
    tagger: Tagger, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Compute emission scores by position, tag and window. ``tape`` records activations for backpropagation.

    The state is updated in place. Its axes are (unit, direction, window), so each gate is contiguous.
    """
    (n_steps, n_windows), n_features = symbols.shape, tagger.embedding.shape[1]
    n_hidden = tagger.readout.shape[2] - 1
    embedding = tagger.embedding.T.copy()
    inputs = np.zeros((n_features + n_hidden + 1, 2, n_windows), embedding.dtype)
    inputs[-1] = 1
    features = inputs[:n_features]
    hidden = inputs[n_features:-1]
    units = np.empty((4 * n_hidden, 2, n_windows), embedding.dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(units, 4)
    gates = units[: 3 * n_hidden]
    cell = np.zeros_like(hidden)
    scores = np.zeros((n_steps, len(tagger.transitions), n_windows), embedding.dtype)
    for step, step_symbols in enumerate(
        np.ascontiguousarray(np.stack([symbols, symbols[::-1]], axis=1))
    ):
        embedding.take(step_symbols, axis=1, out=features, mode="clip")
        np.matmul(
            tagger.recurrent,
            _to_direction_major(inputs),
            out=_to_direction_major(units),
        )
        gates.clip(0, 1, out=gates)
        if tape is not None:
            step_inputs = _to_direction_major(inputs).copy()
            prev_cell = _to_direction_major(cell).copy()
        # The previous hidden state is no longer needed, so use it as a scratch buffer until the new one is written.
        _softsign(candidate, out=candidate, spare=hidden)
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=hidden)
        _softsign(cell, out=hidden, spare=hidden)
        if tape is not None:
            step_units = (
                _to_direction_major(units).copy().reshape(2, 4, n_hidden, n_windows)
            )
            tape.append(
                (step_inputs, step_units, prev_cell, _to_direction_major(hidden).copy())
            )
        hidden *= output_gate
        forward, backward = tagger.readout @ _to_direction_major(inputs[n_features:])
        scores[step] += forward
        scores[~step] += backward
    return scores


def _to_direction_major(state: np.ndarray) -> np.ndarray:
    return state.swapaxes(0, 1)


def _softsign(values: np.ndarray, out: np.ndarray, spare: np.ndarray) -> None:
    np.abs(values, out=spare)
    spare += 1
    np.divide(values, spare, out=out)


def decode(tagger: Tagger, scores: np.ndarray) -> np.ndarray:
    """Return the Viterbi tags by position and window. A window may begin or end in the middle of a span."""
    all_outside_score = scores[0, OUTSIDE_TAG]
    for outside_emission in scores[1:, OUTSIDE_TAG]:
        all_outside_score = outside_emission + (
            all_outside_score + tagger.transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        )

    # Skip backtracking for windows where no path outscores the all-outside path.
    candidate_windows = np.flatnonzero(
        _path_score_upper_bound(scores, tagger.transitions) > all_outside_score
    )
    trellis = scores.take(candidate_windows, axis=2)
    _viterbi_forward(trellis, tagger.transitions)
    has_spans = trellis[-1].max(axis=0) > all_outside_score[candidate_windows]
    trellis = trellis[:, :, has_spans]
    paths = np.empty((len(scores), has_spans.sum()), np.uint8)
    transition_scores = 0
    for step in reversed(range(len(scores))):
        paths[step] = best_tags = (trellis[step] + transition_scores).argmax(axis=0)
        transition_scores = tagger.transitions.take(best_tags, axis=1)
    tags = np.full(scores[:, 0].shape, OUTSIDE_TAG, np.uint8)
    tags[:, candidate_windows[has_spans]] = paths
    return tags


def _path_score_upper_bound(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return an upper bound on each window's path score by running Viterbi with all span kinds merged into one.

    Each merged tag or transition takes the maximum score of its members. Sums are computed in the same order as
    for the full tag set, so floating-point rounding cannot violate the bound.
    """
    trellis = np.stack(
        [scores[:, tag_slice].max(axis=1) for tag_slice in _BIO_TAG_SLICES], axis=1
    )
    _viterbi_forward(
        trellis,
        np.array(
            [
                [
                    transitions[prev_tags, next_tags].max()
                    for next_tags in _BIO_TAG_SLICES
                ]
                for prev_tags in _BIO_TAG_SLICES
            ]
        ),
    )
    return trellis[-1].max(axis=0)


def _viterbi_forward(scores: np.ndarray, transitions: np.ndarray) -> None:
    """Replace each emission score in place with the score of the best path ending at that position and tag."""
    transition_scores = transitions[:, :, None]
    for prev_scores, next_scores in zip(scores[:, :, None], scores[1:]):
        next_scores += (prev_scores + transition_scores).max(axis=0)


def fit(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_kinds: int,
    n_hidden: int = 8,
    n_updates: int = 600,
    batch_size: int = 64,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Maximise the likelihood of ``tags`` with Adam. With no training examples, the tagger predicts no spans."""
    rng = np.random.default_rng(seed)
    tagger = init_tagger(n_kinds, n_hidden, rng)
    first_moments = [np.zeros_like(param) for param in tagger]
    second_moments = [np.zeros_like(param) for param in tagger]
    for step in range(1, n_updates + 1 if symbols.size else 0):
        batch = rng.integers(symbols.shape[1], size=batch_size)
        _, grads = compute_loss_and_gradients(tagger, symbols[:, batch], tags[:, batch])
        clip_scale = 1 / max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / n_updates))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            tagger, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger


def init_tagger(n_kinds: int, n_hidden: int, rng: np.random.Generator) -> Tagger:
    """Initialise random weights that tag everything as outside and penalise invalid BIO transitions."""
    n_tags = 2 * n_kinds + 1
    recurrent = rng.normal(0, 0.08, (2, 4, n_hidden, N_FEATURES + n_hidden + 1))
    recurrent[:, 3] *= 4
    recurrent[:, :3, :, -1] = 0.5
    readout = rng.normal(0, 0.1, (2, n_tags, n_hidden + 1))
    readout[:, OUTSIDE_TAG, -1] = 1.5
    prev_tag, next_tag = np.indices((n_tags, n_tags))
    is_invalid = (
        (next_tag > OUTSIDE_TAG)
        & (next_tag % 2 == 0)
        & (prev_tag != next_tag)
        & (prev_tag != next_tag - 1)
    )
    embedding = rng.normal(0, 0.3, (N_SYMBOLS, N_FEATURES))
    params = (
        embedding,
        recurrent.reshape(2, 4 * n_hidden, -1),
        readout,
        _INVALID_TRANSITION_SCORE * is_invalid,
    )
    return Tagger(*(param.astype(np.float32) for param in params))


def compute_loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the negative log likelihood of ``tags`` and its gradients, using backpropagation through time."""
    tape: list = []
    loss, d_scores, d_transitions = _crf_loss(
        emissions(tagger, symbols, tape), tagger.transitions, tags
    )
    n_features = tagger.embedding.shape[1]
    inputs, units, prev_cell, cell_activation = map(np.stack, zip(*tape))
    input_gate, forget_gate, output_gate, candidate = np.moveaxis(units, 2, 0)
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(inputs.dtype)
    d_outputs = tagger.readout.mT[:, :-1] @ d_scores

    # Local derivatives of the cell state (hidden state for the output gate) with respect to each pre-activation.
    d_units = np.stack(
        [
            candidate,
            prev_cell,
            cell_activation,
            input_gate * (1 - np.abs(candidate)) ** 2,
        ],
        axis=2,
    )
    d_units[:, :, :3] *= (0 < units[:, :, :3]) & (units[:, :, :3] < 1)
    d_hidden_d_cell = output_gate * (1 - np.abs(cell_activation)) ** 2
    d_units_flat = d_units.reshape(len(tape), 2, -1, symbols.shape[1])
    d_inputs = np.zeros_like(inputs)
    d_hidden = d_cell = 0
    for step in reversed(range(len(tape))):
        d_hidden = d_hidden + d_outputs[step]
        d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
        d_units[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_inputs[step] = tagger.recurrent.mT @ d_units_flat[step]
        d_hidden = d_inputs[step, :, n_features:-1]
        d_cell = d_cell * forget_gate[step]

    d_features = d_inputs[:, 0, :n_features] + d_inputs[::-1, 1, :n_features]
    d_embedding = [
        np.bincount(symbols.ravel(), grads.ravel(), N_SYMBOLS)
        for grads in d_features.swapaxes(0, 1)
    ]
    outputs = np.concatenate([output_gate * cell_activation, inputs[:, :, -1:]], axis=2)
    d_recurrent = (d_units_flat @ inputs.mT).sum(axis=0)
    d_readout = (d_scores @ outputs.mT).sum(axis=0)
    return loss, Tagger(
        np.stack(d_embedding, axis=1), d_recurrent, d_readout, d_transitions
    )


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed tags and transitions) by forward-backward."""
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(scores)):
        if step:
            alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    exp_scores /= scales
    for step in range(len(scores) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])

    observed_tags = np.eye(len(transitions))[tags].mT
    observed_transitions = (observed_tags[:-1] @ observed_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        alpha[:-1] @ (exp_scores * beta)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (observed_tags * scores).sum()
        - (observed_transitions * transitions).sum()
    )
    return (
        float(loss),
        alpha * beta - observed_tags,
        expected_transitions - observed_transitions,
    )
