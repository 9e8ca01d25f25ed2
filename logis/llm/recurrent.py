"""A bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of feature vectors, laid out as (step, window, feature),
with a mask that is 0 where a window has ended. The network gives one logit
per window.
"""

from __future__ import annotations

import numpy as np

DIRECTIONS = ("forward", "backward")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(n_features: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Small random weights; columns of the gates are update, reset and candidate."""
    rng = np.random.default_rng(seed)
    scaled = lambda rows, columns: rng.normal(0, rows**-0.5, (rows, columns)).astype(np.float32)
    out = {}
    for name in DIRECTIONS:
        out[f"{name}_input"] = scaled(n_features, 3 * hidden)
        out[f"{name}_state"] = scaled(hidden, 3 * hidden)
        out[f"{name}_bias"] = np.zeros(3 * hidden, np.float32)
    out["attention"] = scaled(2 * hidden, hidden)
    out["attention_bias"] = np.zeros(hidden, np.float32)
    out["query"] = scaled(hidden, 1)[:, 0]
    out["output"] = scaled(2 * hidden, 1)[:, 0]
    out["output_bias"] = np.zeros(1, np.float32)
    return out


def _read(p: dict[str, np.ndarray], name: str, inputs: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction after every step."""
    weights = p[f"{name}_state"]
    n = weights.shape[0]
    steps = range(len(inputs)) if name == "forward" else range(len(inputs) - 1, -1, -1)
    states = np.empty((*inputs.shape[:2], n), inputs.dtype)
    state = np.zeros((inputs.shape[1], n), inputs.dtype)
    for t in steps:
        given = inputs[t] @ p[f"{name}_input"] + p[f"{name}_bias"]
        gates = _sigmoid(given[:, : 2 * n] + state @ weights[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        candidate = np.tanh(given[:, 2 * n :] + (reset * state) @ weights[:, 2 * n :])
        if keep is not None:
            keep.append((t, state, update, reset, candidate))
        state = (state + update * (candidate - state)) * mask[t][:, None]
        states[t] = state
    return states


def _pool(p: dict[str, np.ndarray], states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each window's states averaged by attention; an empty window gives zeros."""
    seen = np.tanh(states @ p["attention"] + p["attention_bias"])
    weight = np.exp(np.clip(seen @ p["query"], -30, 30)) * mask
    weight /= np.maximum(weight.sum(0), 1e-12)
    return seen, weight, np.einsum("tn,tnh->nh", weight, states)


def logits(p: dict[str, np.ndarray], inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """One logit per window."""
    states = np.concatenate([_read(p, name, inputs, mask, None) for name in DIRECTIONS], axis=2)
    return _pool(p, states, mask)[2] @ p["output"] + p["output_bias"]


def loss_and_gradients(
    p: dict[str, np.ndarray], inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of the windows' labels and its gradient by every parameter."""
    kept = {name: [] for name in DIRECTIONS}
    states = np.concatenate([_read(p, name, inputs, mask, kept[name]) for name in DIRECTIONS], axis=2)
    seen, weight, pooled = _pool(p, states, mask)
    logit = pooled @ p["output"] + p["output_bias"]
    loss = float(np.mean(np.logaddexp(0, logit) - labels * logit))
    by_logit = (_sigmoid(logit) - labels) / len(labels)
    g = {"output": pooled.T @ by_logit, "output_bias": by_logit.sum(keepdims=True)}
    by_pooled = by_logit[:, None] * p["output"]
    by_weight = np.einsum("nh,tnh->tn", by_pooled, states)
    by_score = weight * (by_weight - (weight * by_weight).sum(0))
    by_seen = by_score[:, :, None] * p["query"] * (1 - seen**2)
    g["query"] = np.einsum("tn,tnh->h", by_score, seen)
    g["attention"] = np.einsum("tni,tnh->ih", states, by_seen)
    g["attention_bias"] = by_seen.sum((0, 1))
    by_states = weight[:, :, None] * by_pooled + by_seen @ p["attention"].T
    n = p["forward_state"].shape[0]
    for place, name in enumerate(DIRECTIONS):
        weights = p[f"{name}_state"]
        by_input, by_weights = np.zeros_like(p[f"{name}_input"]), np.zeros_like(weights)
        by_bias, later = np.zeros_like(p[f"{name}_bias"]), 0.0
        for t, state, update, reset, candidate in reversed(kept[name]):
            by_state = (by_states[t][:, place * n : (place + 1) * n] + later) * mask[t][:, None]
            by_candidate = by_state * update * (1 - candidate**2)
            by_reset_state = by_candidate @ weights[:, 2 * n :].T
            by_gates = np.concatenate(
                (
                    by_state * (candidate - state) * update * (1 - update),
                    by_reset_state * state * reset * (1 - reset),
                ),
                axis=1,
            )
            by_given = np.concatenate((by_gates, by_candidate), axis=1)
            by_input += inputs[t].T @ by_given
            by_bias += by_given.sum(0)
            by_weights[:, : 2 * n] += state.T @ by_gates
            by_weights[:, 2 * n :] += (reset * state).T @ by_candidate
            later = by_state * (1 - update) + by_reset_state * reset + by_gates @ weights[:, : 2 * n].T
        g |= {f"{name}_input": by_input, f"{name}_state": by_weights, f"{name}_bias": by_bias}
    return loss, g


class Adam:
    """Adaptive steps down the gradient, changing the parameters in place."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = 0.01):
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for name, g in gradients.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.001 * (g * g - self.square[name])
            mean = self.mean[name] / (1 - 0.9**self.steps)
            square = self.square[name] / (1 - 0.999**self.steps)
            self.parameters[name] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.parameters[name].dtype)
