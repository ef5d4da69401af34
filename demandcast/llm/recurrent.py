"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Sequences are arrays of shape (time, features, batch), so each time step is one matrix product.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]
_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_network(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Randomly initialize weights. Each direction stacks its reset, update and candidate rows."""
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def compute_logits(network: Parameters, inputs: np.ndarray) -> np.ndarray:
    """Return the logit for each sequence."""
    states = _bidirectional_forward(network, inputs, (None, None))
    return _attention_pool(network, states)[0]


def compute_gradients(
    network: Parameters, inputs: np.ndarray, labels: np.ndarray, flipped: float
) -> tuple[Parameters, np.ndarray]:
    """Compute gradients of the mean log loss with respect to the parameters and inputs.

    ``flipped`` is the assumed label noise rate. Modelling it makes the gradient vanish for
    examples whose label strongly contradicts the prediction.
    """
    caches = ([], [])
    states = _bidirectional_forward(network, inputs, caches)
    logits, attention, step_logits = _attention_pool(network, states)

    sign = 2 * labels - 1
    label_prob = sigmoid(sign * logits)
    scaled_prob = (1 - 2 * flipped) * label_prob + 1e-12
    d_logits = (
        -sign * (1 - label_prob) * scaled_prob / (scaled_prob + flipped) / len(labels)
    )
    d_step_logits = attention * d_logits
    d_scores = d_step_logits * (step_logits - (attention * step_logits).sum(axis=0))
    gradients = {name: np.zeros_like(values) for name, values in network.items()}
    gradients["output_bias"] += d_logits.sum()
    gradients["output"] += np.einsum("tfb,tb->f", states, d_step_logits)
    gradients["attention"] += np.einsum("tfb,tb->f", states, d_scores)
    d_states = network["output"][:, None] * d_step_logits[:, None]
    d_states += network["attention"][:, None] * d_scores[:, None]

    d_inputs = np.zeros_like(inputs)
    for direction, (order, d_outputs) in enumerate(
        zip(_DIRECTIONS, np.split(d_states, 2, axis=1))
    ):
        d_gates, gradients["state"][direction] = _backprop_through_time(
            network["state"][direction], caches[direction], d_outputs[order]
        )
        gradients["input"][direction] = np.tensordot(
            d_gates, inputs[order], axes=([0, 2], [0, 2])
        )
        gradients["gate_bias"][direction] = d_gates.sum(axis=(0, 2))[:, None]
        d_inputs[order] += network["input"][direction].T @ d_gates
    return gradients, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Parameters, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._square = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            self._parameters[name] -= (
                step_size * self._mean[name] / (np.sqrt(self._square[name]) + 1e-8)
            )


def _bidirectional_forward(
    network: Parameters, inputs: np.ndarray, caches: tuple
) -> np.ndarray:
    """Return the hidden states at every time step, forward direction first.

    Activations needed for backpropagation are appended to each direction's cache, if provided.
    """
    hidden_size = network["state"].shape[2]
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    for direction, (order, outputs) in enumerate(
        zip(_DIRECTIONS, np.split(states, 2, axis=1))
    ):
        state = np.zeros_like(outputs[0])
        for step_input, step_output in zip(inputs[order], outputs[order]):
            input_proj = network["input"][direction] @ step_input
            hidden_proj = network["state"][direction] @ state
            input_proj += network["gate_bias"][direction]
            gates = sigmoid(input_proj[:-hidden_size] + hidden_proj[:-hidden_size])
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * hidden_proj[-hidden_size:]
            )
            if caches[direction] is not None:
                caches[direction].append(
                    (state, reset, update, candidate, hidden_proj[-hidden_size:])
                )
            state = np.add(candidate, update * (state - candidate), out=step_output)
    return states


def _attention_pool(
    network: Parameters, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the attention-pooled logits, the attention weights and the per-step logits."""
    scores = network["attention"] @ states
    step_logits = network["output"] @ states
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + network["output_bias"],
        attention,
        step_logits,
    )


def _backprop_through_time(
    weights: np.ndarray, cache: list, d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients with respect to each step's gate pre-activations and to ``weights``."""
    d_gates = []
    d_weights = np.zeros_like(weights)
    d_recurrent = 0
    for (prev_state, reset, update, candidate, hidden_proj), d_output in zip(
        cache[::-1], d_outputs[::-1]
    ):
        d_state = d_recurrent + d_output
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (prev_state - candidate) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
        d_gates.append(np.concatenate([d_reset, d_update, d_candidate]))
        d_weights += d_hidden_proj @ prev_state.T
        d_recurrent = d_state * update + weights.T @ d_hidden_proj
    return np.stack(d_gates[::-1]), d_weights
