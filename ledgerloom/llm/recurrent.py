"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Inputs have shape (steps, features, windows). Putting the window (batch) axis last keeps each gate contiguous in
memory, and both directions are computed in a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for both directions. The output layer is zero-initialised, so all logits start at 0."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(0, hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass that computes `logits` per window. `mask` has shape (steps, windows) and is false for padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ) -> None:
        num_steps = len(inputs)
        hidden_size = weights["state"].shape[2]
        num_windows = inputs.shape[2]
        self._weights, self._trace = weights, []
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._outputs = np.empty(
            (num_steps, 2 * hidden_size, num_windows), inputs.dtype
        )
        state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
        for step in range(num_steps):
            input_proj = weights["input"] @ self._inputs[step]
            state_proj = weights["state"] @ state
            input_proj += weights["gate_bias"]
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate_state_proj = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(
                reset * candidate_state_proj + input_proj[:, 2 * hidden_size :]
            )
            if for_training:
                self._trace.append(
                    (state, reset, update, candidate_state_proj, candidate)
                )
            state = (candidate - state) * update + state
            (
                self._outputs[step, :hidden_size],
                self._outputs[-1 - step, hidden_size:],
            ) = state

        attention_scores, self._evidence = (
            np.stack([weights["attention"], weights["output"]]) @ self._outputs
        ).swapaxes(0, 1)
        attention_scores = np.where(mask, attention_scores, -np.inf)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so pooling its per-step logits is equivalent to applying it to the pooled states.
        self._pooled = (self._attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` and return the gradients with respect to the weights and inputs."""
        weights = self._weights
        hidden_size = self._weights["state"].shape[2]
        d_step_logits = self._attention * d_logits
        d_attention_scores = d_step_logits * (self._evidence - self._pooled)
        gradients = {
            name: np.zeros_like(values) for name, values in weights.items()
        } | {
            "attention": np.einsum("tw,thw->h", d_attention_scores, self._outputs),
            "output": np.einsum("tw,thw->h", d_step_logits, self._outputs),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_outputs = np.stack([weights["attention"], weights["output"]]).T @ np.stack(
            [d_attention_scores, d_step_logits], axis=1
        )
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )

        d_inputs, d_state = np.empty_like(self._inputs), 0
        for step in reversed(range(len(d_states))):
            prev_state, reset, update, candidate_state_proj, candidate = self._trace[
                step
            ]
            d_state = d_state + d_states[step]
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            gradients["input"] += d_input_proj @ self._inputs[step].swapaxes(1, 2)
            gradients["state"] += d_state_proj @ prev_state.swapaxes(1, 2)
            gradients["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = weights["input"].swapaxes(1, 2) @ d_input_proj
            d_state = (
                d_state * (1 - update) + weights["state"].swapaxes(1, 2) @ d_state_proj
            )
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """Adam optimiser (Kingma and Ba) that updates a single parameter array in place."""

    values: np.ndarray
    damping: float = 1e-6
    steps: int = field(init=False, default=0)

    def __post_init__(self) -> None:
        self._mean, self._square = np.zeros_like(self.values), np.zeros_like(
            self.values
        )

    def step(
        self,
        gradient: np.ndarray,
        learning_rate: float,
        rows: np.ndarray | slice = slice(None),
    ) -> None:
        """Apply one update step. `gradient` covers only the given `rows`, which must be distinct."""
        self.steps += 1
        first_moment = self._mean[rows] = 0.9 * self._mean[rows] + 0.1 * gradient
        second_moment = self._square[rows] = (
            0.99 * self._square[rows] + 0.01 * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - 0.99**self.steps)) + self.damping
        self.values[rows] -= (
            learning_rate * first_moment / (1 - 0.9**self.steps) / denominator
        )
