"""A bidirectional gated recurrent unit (GRU) network that classifies each byte in a text window.

Inputs are integer matrices with one window per column, padded at the end with ``PADDING``.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256

# Saturates the update gate at 0, so padding leaves the hidden state unchanged and gets no gradient.
_CLOSED_GATE_LOGIT = -60.0
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights, indexed by direction and, where applicable, gate (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


def init_network(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Network:
    """Initialize random weights, biasing update gates toward 0 to retain long-range context."""
    input_weights = rng.normal(0, 0.3, (2, 3, PADDING + 1, hidden_size))
    input_weights[:, 0] -= np.linspace(0, 3, hidden_size)
    input_weights[:, 0, PADDING] = _CLOSED_GATE_LOGIT
    recurrent_weights = rng.normal(
        0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size)
    )
    output_weights = rng.normal(0, hidden_size**-0.5, (2, n_classes, hidden_size))
    params = (
        input_weights,
        recurrent_weights,
        output_weights,
        np.zeros((n_classes, 1)),
    )
    return Network(*(param.astype(np.float32) for param in params))


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by (class, position, window), with 0 at padded positions."""
    states = [_run(network, direction, windows) for direction in range(2)]
    return _classify(network, states, windows)


def compute_loss_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean per-byte cross-entropy loss, given one label per window."""
    caches = ([], [])
    states = [
        _run(network, direction, windows, caches[direction]) for direction in range(2)
    ]
    is_text = windows != PADDING
    d_logits = _classify(network, states, windows)
    d_logits[labels, :, np.arange(len(labels))] -= is_text.T
    d_logits = d_logits.reshape(len(d_logits), -1) / int(is_text.sum())

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=1)
    for direction, state in enumerate(states):
        grads.output[direction] = d_logits @ state.reshape(windows.size, -1)
        d_states = (d_logits.T @ network.output[direction]).reshape(state.shape)
        order = _DIRECTIONS[direction]
        grads.inputs[direction], grads.recurrent[direction] = (
            _backpropagate_through_time(
                network.recurrent[direction],
                windows[order],
                caches[direction],
                d_states[order],
            )
        )
    return grads


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    learning_rate: float = 0.04,
) -> Network:
    """Train a network with Adam, class-balanced sampling and linear learning rate decay to 0."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    network = init_network(hidden_size, len(counts), rng)
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in range(2)
    )
    batches = rng.choice(
        len(labels), (steps, batch_size), p=1 / (counts[labels] * len(counts))
    )
    for step, batch_indices in enumerate(batches, start=1):
        grads = compute_loss_gradient(
            network, windows[:, batch_indices], labels[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _run(
    network: Network,
    direction: int,
    windows: np.ndarray,
    cache: list[_StepCache] | None = None,
) -> np.ndarray:
    """Compute one direction's hidden states by position and window. The hot loop works in place."""
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    states = np.empty((*windows.shape, input_weights.shape[-1]), input_weights.dtype)
    prev_state = np.zeros_like(states[0])
    order = _DIRECTIONS[direction]
    for byte_ids, state in zip(windows[order], states[order], strict=True):
        gates = input_weights.take(byte_ids, axis=1)
        hidden_proj = prev_state @ recurrent_weights
        gates[:2] += hidden_proj[:2]
        update, reset = _sigmoid_in_place(gates[:2])
        candidate = gates[2]
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, prev_state, out=state)
        state *= update
        state += prev_state
        if cache is not None:
            cache.append(
                _StepCache(prev_state, update, reset, candidate, hidden_proj[2])
            )
        prev_state = state
    return states


def _sigmoid_in_place(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _classify(
    network: Network, states: list[np.ndarray], windows: np.ndarray
) -> np.ndarray:
    forward, backward = (state.reshape(windows.size, -1).T for state in states)
    scores = network.output[0] @ forward
    scores += network.output[1] @ backward
    scores += network.bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING).ravel() / scores.sum(axis=0)
    return scores.reshape(-1, *windows.shape)


def _backpropagate_through_time(
    recurrent_weights: np.ndarray,
    windows: np.ndarray,
    cache: list[_StepCache],
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the input and recurrent weight gradients for one direction.

    ``windows``, ``cache`` and ``d_states`` must be in that direction's time order.
    """
    hidden_size = recurrent_weights.shape[-1]
    transposed_weights = recurrent_weights.transpose(0, 2, 1).copy()
    d_gates = np.empty((3, *d_states.shape), recurrent_weights.dtype)
    d_recurrent = np.zeros_like(recurrent_weights)
    d_prev_state = np.zeros_like(d_states[0])
    for t in reversed(range(len(cache))):
        prev_state, update, reset, candidate, hidden_proj = cache[t]
        d_state = d_states[t] + d_prev_state
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_gates[:, t] = d_hidden_proj = np.stack([d_update, d_reset, d_candidate])
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.T @ d_hidden_proj
        d_prev_state = d_state * (1 - update) + (
            d_hidden_proj @ transposed_weights
        ).sum(axis=0)

    indices = (
        windows[..., None].astype(np.intp) * hidden_size + np.arange(hidden_size)
    ).ravel()
    d_inputs = [
        np.bincount(indices, grad.ravel(), (PADDING + 1) * hidden_size)
        for grad in d_gates
    ]
    return np.reshape(d_inputs, (3, PADDING + 1, hidden_size)), d_recurrent
