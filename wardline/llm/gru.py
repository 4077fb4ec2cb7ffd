"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a batch of segments.

Arrays are laid out as (position, direction, unit, segment), so each NumPy call is vectorized over both directions
and all segments. The backward direction applies the same recurrence to the reversed sequence. Segments are either
independent, as in training, or consecutive chunks of one long sequence, with hidden states propagated between them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token that separates texts and fills short segments. It resets the hidden state.
PAD = 256
# Hidden states lie between -1 and 1 and are treated as equal if they differ only by float32 rounding error.
ROUNDING_TOLERANCE = 5e-7
STEPS_PER_COMPARISON = 16
LEARNING_RATE = 0.05
MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Model parameters: token embeddings, per-direction input and recurrent weights (for the update gate, reset
    gate and candidate state), per-direction output weights, and the output bias."""

    symbols: np.ndarray
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    vectors: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def initial_weights(units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. `units` is both the hidden size per direction and the embedding size."""
    shapes = (
        (PAD + 1, units),
        (2, 3 * units, units),
        (2, 3 * units, units),
        (2, n_labels, units),
    )
    matrices = (
        rng.normal(0, units**-0.5, shape).astype(np.float32) for shape in shapes
    )
    return Weights(*matrices, np.zeros((n_labels, 1), np.float32))


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply softsign, x / (1 + |x|), in place. It is shaped like tanh but much cheaper to compute."""
    denominator = np.abs(values)
    denominator += 1
    values /= denominator


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def initial_state(weights: Weights, n_segments: int) -> np.ndarray:
    """Return a zero hidden state of shape (direction, unit, segment)."""
    return np.zeros(
        (2, weights.recurrent.shape[2], n_segments), weights.recurrent.dtype
    )


def _run(
    weights: Weights, segments: np.ndarray, state: np.ndarray | None = None
) -> Iterator[_Step]:
    state = initial_state(weights, segments.shape[1]) if state is None else state
    units = state.shape[1]
    for tokens in np.stack([segments, segments[::-1]], axis=1):
        embeddings = weights.symbols.take(tokens, axis=0)
        input_proj = weights.inputs @ embeddings.swapaxes(1, 2)
        hidden_proj = weights.recurrent @ state
        gates = input_proj[:, : 2 * units]
        candidate = input_proj[:, 2 * units :]
        gates += hidden_proj[:, : 2 * units]
        _softsign_inplace(gates)
        gates += 1
        gates *= 0.5
        update = gates[:, :units]
        reset = gates[:, units:]
        hidden_proj = hidden_proj[:, 2 * units :]
        candidate += reset * hidden_proj
        _softsign_inplace(candidate)
        prev_state, state = state, candidate - state
        state *= update
        state += prev_state
        state *= (tokens != PAD).astype(state.dtype)[:, None]
        yield _Step(
            embeddings, prev_state, update, reset, hidden_proj, candidate, state
        )


def chained_states(
    weights: Weights, chunks: np.ndarray, forward: np.ndarray, backward: np.ndarray
) -> np.ndarray:
    """Compute hidden states of shape (step, direction, unit, chunk), treating the chunks as one sequence.

    `forward` is the initial state of the first chunk and `backward` that of the last. All chunks first run in
    parallel, with the other initial states set to zero. They are then rerun from their neighbours' final states,
    stopping early once they match the previous run, until the boundary states converge. Each iteration finalizes at
    least one more chunk, so this works for any weights; a network with short memory needs only one short rerun.
    """
    start_states = initial_state(weights, chunks.shape[1])
    start_states[0, :, 0], start_states[1, :, -1] = forward, backward
    states = np.empty((len(chunks), *start_states.shape), start_states.dtype)
    for t, step in enumerate(_run(weights, chunks, start_states)):
        states[t] = step.state
    while True:
        propagated = start_states.copy()
        propagated[0, :, 1:], propagated[1, :, :-1] = (
            states[-1, 0, :, :-1],
            states[-1, 1, :, 1:],
        )
        if not len(
            stale := np.flatnonzero(
                np.abs(propagated - start_states).max(axis=(0, 1)) > ROUNDING_TOLERANCE
            )
        ):
            return states
        rerun = slice(stale[0], stale[-1] + 1)
        start_states[..., rerun], cached_states = (
            propagated[..., rerun],
            states[..., rerun],
        )
        for t, step in enumerate(
            _run(weights, chunks[:, rerun], propagated[..., rerun])
        ):
            if (
                t % STEPS_PER_COMPARISON == 0
                and np.abs(step.state - cached_states[t]).max() <= ROUNDING_TOLERANCE
            ):
                break
            cached_states[t] = step.state


def predict_from_states(
    weights: Weights, forward: np.ndarray, backward: np.ndarray, segments: np.ndarray
) -> np.ndarray:
    """Compute probabilities of shape (position, label, segment) from both directions' states. Padding gets zeros."""
    logits = weights.output[0] @ forward + weights.output[1] @ backward + weights.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * (
        (segments != PAD)[:, None] / exp_logits.sum(axis=1, keepdims=True)
    )


def _probabilities(
    weights: Weights, steps: Iterable[_Step], segments: np.ndarray
) -> np.ndarray:
    states = np.stack([step.state for step in steps])
    return predict_from_states(weights, states[:, 0], states[::-1, 1], segments)


def predict_positions(
    weights: Weights, segments: np.ndarray, state: np.ndarray | None = None
) -> np.ndarray:
    """Predict label probabilities for independent segments shaped (position, segment). `state` defaults to zeros."""
    return _probabilities(weights, _run(weights, segments, state), segments)


def compute_gradients(
    weights: Weights,
    segments: np.ndarray,
    labels: np.ndarray,
    state: np.ndarray | None = None,
) -> tuple[Weights, np.ndarray]:
    """Backpropagate mean cross-entropy through time, with one label per segment. Return gradients and final state."""
    steps = list(_run(weights, segments, state))
    mask = segments != PAD
    d_logits = _probabilities(weights, steps, segments)
    d_logits[:, labels, np.arange(len(labels))] -= mask
    d_logits /= mask.sum()
    grads = Weights(*map(np.zeros_like, weights))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    d_state = np.zeros_like(steps[0].state)
    d_embed = np.zeros((len(steps), *steps[0].vectors.shape), d_logits.dtype)
    for t, step in reversed(list(enumerate(steps))):
        d_step_logits = d_logits[[t, -1 - t]]
        d_state += weights.output.swapaxes(1, 2) @ d_step_logits
        d_state *= mask[[t, -1 - t], None]
        d_candidate = d_state * step.update * _softsign_derivative(step.candidate)
        d_update = (
            d_state
            * (step.candidate - step.before)
            * _softsign_derivative(2 * step.update - 1)
            / 2
        )
        d_reset = (
            d_candidate * step.recalled * _softsign_derivative(2 * step.reset - 1) / 2
        )
        d_hidden_proj = np.concatenate(
            [d_update, d_reset, d_candidate * step.reset], axis=1
        )
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        grads.output[...] += d_step_logits @ step.state.swapaxes(1, 2)
        grads.recurrent[...] += d_hidden_proj @ step.before.swapaxes(1, 2)
        grads.inputs[...] += d_input_proj @ step.vectors
        d_embed[t] = d_input_proj.swapaxes(1, 2) @ weights.inputs
        d_state = (
            d_state * (1 - step.update)
            + weights.recurrent.swapaxes(1, 2) @ d_hidden_proj
        )
    for column, column_grads in zip(
        grads.symbols.T, np.moveaxis(d_embed[:, 0] + d_embed[::-1, 1], 2, 0)
    ):
        column[:] = np.bincount(segments.ravel(), column_grads.ravel(), PAD + 1)
    return grads, steps[-1].state


def train(
    weights: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray]], n_steps: int
) -> Weights:
    """Train on `(segments, labels)` batches using Adam, gradient clipping and linear learning rate decay to zero.

    Each batch starts from the previous batch's final hidden state. This exposes the network to the states that occur
    in long texts and teaches it to forget a label when the text changes.
    """
    weights, state = Weights(*map(np.copy, weights)), None
    first_moments, second_moments = (
        list(map(np.zeros_like, weights)) for _ in range(2)
    )
    for step, batch in zip(range(1, n_steps + 1), batches):
        grads, state = compute_gradients(weights, *batch, state)
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            grad *= MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights
