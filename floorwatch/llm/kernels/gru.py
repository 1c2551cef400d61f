"""A bidirectional GRU (Cho et al. 2014) that classifies every byte of a text.

Texts are split into segments and processed in batches, with both directions computed in the same
step. Array axes are ordered as time, gate (update, reset, candidate), direction, segment and
hidden unit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from floorwatch.llm.kernels.arrays import parent_indices, expand_ranges

PAD_SYMBOL = 256
NUM_SYMBOLS = 257
SEGMENT_BYTES = 128
INFERENCE_BATCH_SIZE = 768
TRAINING_SEGMENT_BYTES = 48
TRAINING_BATCH_SIZE = 96
LEARNING_RATE = 0.04


class Network(NamedTuple):
    """GRU parameters: per-gate input embeddings, recurrent weights, and output weights and bias."""

    inputs: np.ndarray
    feedback: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Randomly initialize a network. Padding zeroes the update gate, preserving the state."""
    embeddings = rng.normal(0, 0.3, (3, 2 * NUM_SYMBOLS, hidden_size))
    embeddings[0, [PAD_SYMBOL, NUM_SYMBOLS + PAD_SYMBOL]] = -1e4
    recurrent_weights = rng.normal(
        0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
    )
    output_weights = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
    params = (embeddings, recurrent_weights, output_weights, np.zeros((num_classes, 1)))
    return Network(*(param.astype(np.float32) for param in params))


def predict_probabilities(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's class probabilities averaged over its bytes, or zeros if it is empty."""
    sizes = np.diff(offsets)
    segment_counts = -(-sizes // SEGMENT_BYTES)
    text_idx = parent_indices(segment_counts)
    starts = offsets[text_idx] + SEGMENT_BYTES * expand_ranges(0, segment_counts)
    totals = np.zeros((len(sizes), len(network.bias)))
    for batch_start in range(0, len(starts), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        symbols = build_padded_segments(
            data, starts[batch], offsets[text_idx[batch] + 1], SEGMENT_BYTES
        )
        states = np.stack(
            [
                state
                for state, *_ in _forward_steps(
                    network, _bidirectional_indices(symbols)
                )
            ]
        )
        probs = (
            _output_probabilities(network, states) * (symbols != PAD_SYMBOL)[:, None]
        )
        np.add.at(totals, text_idx[batch], probs.sum(axis=0).T)
    return totals / np.maximum(sizes, 1)[:, None]


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
) -> Network:
    """Train a network with Adam on class-balanced random segments of non-empty texts."""
    rng = np.random.default_rng(seed)
    sizes = np.diff(offsets)
    class_bytes = np.bincount(labels, sizes)
    sampling_probs = sizes / class_bytes[labels] / len(class_bytes)
    network = init_network(hidden_size, len(class_bytes), rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_idx = rng.choice(len(labels), TRAINING_BATCH_SIZE, p=sampling_probs)
        starts = offsets[text_idx] + rng.integers(
            np.maximum(sizes[text_idx] - TRAINING_SEGMENT_BYTES, 0) + 1
        )
        # Truncate some segments so that the network also learns to classify short texts.
        ends = starts + rng.integers(2, 4 * TRAINING_SEGMENT_BYTES, len(text_idx))
        symbols = build_padded_segments(
            data,
            starts,
            np.minimum(ends, offsets[text_idx + 1]),
            TRAINING_SEGMENT_BYTES,
        )
        _, grads = loss_and_gradient(network, symbols, labels[text_idx])
        lr = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return network


def build_padded_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column per segment, truncated or right-padded to `length` symbols."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PAD_SYMBOL)
    )


def loss_and_gradient(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean per-byte cross-entropy and its gradient by backpropagation through time."""
    input_ids = _bidirectional_indices(symbols)
    activations = list(_forward_steps(network, input_ids))
    states = np.stack([state for state, *_ in activations])
    loss_weights = (
        (symbols != PAD_SYMBOL) / np.count_nonzero(symbols != PAD_SYMBOL)
    ).astype(states.dtype)
    d_logits = _output_probabilities(network, states)
    segment_idx = np.arange(len(labels))
    loss = -(np.log(d_logits[:, labels, segment_idx] + 1e-30) * loss_weights).sum()
    d_logits[:, labels, segment_idx] -= 1
    d_logits *= loss_weights[:, None]
    d_direction_logits = np.stack((d_logits, d_logits[::-1]), axis=1)
    d_outputs = d_direction_logits.mT @ network.readout

    d_inputs = np.empty((3, *states.shape), states.dtype)
    d_recurrent_weights = np.zeros_like(network.feedback)
    d_state = np.zeros_like(states[0])
    for t in reversed(range(len(input_ids))):
        _, (update, reset), candidate, recurrent_input = activations[t]
        prev_state = states[t - 1] if t else np.zeros_like(d_state)
        d_state += d_outputs[t]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent_input * reset * (1 - reset)
        d_inputs[:, t] = d_gates = np.stack((d_update, d_reset, d_candidate))
        d_gates[2] *= reset
        d_recurrent_weights += prev_state.mT @ d_gates
        d_state = d_state * (1 - update) + (d_gates @ network.feedback.mT).sum(axis=0)

    d_embeddings = np.empty_like(network.inputs)
    for gate, unit in np.ndindex(3, states.shape[-1]):
        grads = d_inputs[gate, ..., unit].ravel()
        d_embeddings[gate, :, unit] = np.bincount(
            input_ids.ravel(), grads, 2 * NUM_SYMBOLS
        )
    d_bias = d_logits.sum(axis=(0, 2))[:, None]
    return loss, Network(
        d_embeddings,
        d_recurrent_weights,
        (d_direction_logits @ states).sum(axis=0),
        d_bias,
    )


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return the embedding indices for each time step and direction."""
    return np.stack((symbols, NUM_SYMBOLS + symbols[::-1]), axis=1)


def _forward_steps(
    network: Network, input_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's hidden state, gates, candidate and the candidate's recurrent input."""
    state = np.zeros(
        (*input_ids.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_ids in input_ids:
        inputs = network.inputs.take(step_ids, axis=1)
        recurrent_inputs = state @ network.feedback
        gates, candidate = inputs[:2], inputs[2]
        # Compute the sigmoid in place, using tanh to avoid overflow.
        gates += recurrent_inputs[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * recurrent_inputs[2]
        np.tanh(candidate, out=candidate)
        state = state + gates[0] * (candidate - state)
        yield state, gates, candidate, recurrent_inputs[2]


def _output_probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    """Return softmax probabilities indexed by position, class and segment."""
    direction_logits = network.readout @ states.mT
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
