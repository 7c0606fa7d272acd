"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

from changefeed.llm.training import sigmoid


class AttentiveRecurrentNet:
    """Reads a window of word inputs in both directions and gives it one logit.

    Attention weighs the states of all words, so a few telling words decide
    wherever they stand. Windows are arrays of (window, word, input), with a mask
    of (window, word) that is 0 behind the end of a text.
    """

    def __init__(self, inputs: int, hidden: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for side in ("forward", "backward"):
            self.weights[f"{side}_in"] = random.normal(0, 0.5, (inputs, 3 * hidden))
            self.weights[f"{side}_state"] = random.normal(0, 0.3, (hidden, 3 * hidden))
            self.weights[f"{side}_bias"] = np.zeros(3 * hidden)
        self.weights |= {"attention": random.normal(0, 0.3, 2 * hidden), "out": random.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1)}
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _states(self, side: str, inputs: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        """The state after each word; `trace` receives what the backward pass needs."""
        n, words, _ = inputs.shape
        size, state_weights = self.hidden, self.weights[f"{side}_state"]
        given = inputs @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        state = np.zeros((n, size), dtype=np.float32)
        states = np.empty((n, words, size), dtype=np.float32)
        for at in range(words) if side == "forward" else reversed(range(words)):
            gates = sigmoid(given[:, at, : 2 * size] + state @ state_weights[:, : 2 * size])
            update, reset = gates[:, :size] * mask[:, at, None], gates[:, size:]
            candidate = np.tanh(given[:, at, 2 * size :] + (reset * state) @ state_weights[:, 2 * size :])
            if trace is not None:
                trace.append((at, state, gates, candidate))
            state = state + update * (candidate - state)
            states[:, at] = state
        return states

    def logits(self, inputs: np.ndarray, mask: np.ndarray, traces: dict | None = None) -> np.ndarray:
        sides = ("forward", "backward")
        states = np.concatenate([self._states(side, inputs, mask, None if traces is None else traces.setdefault(side, [])) for side in sides], axis=2)
        focus = np.where(mask > 0, states @ self.weights["attention"], -1e9)
        focus = np.exp(focus - focus.max(axis=1, keepdims=True))
        focus /= focus.sum(axis=1, keepdims=True)
        pooled = np.einsum("nw,nws->ns", focus, states)
        if traces is not None:
            traces |= {"states": states, "focus": focus, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["out_bias"][0]

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the weighted log loss for every weight, and for the `inputs`."""
        traces: dict = {}
        slope = (importance * (sigmoid(self.logits(inputs, mask, traces)) - targets)).astype(np.float32)
        states, focus, pooled = traces["states"], traces["focus"], traces["pooled"]
        found = {"out": pooled.T @ slope, "out_bias": slope.sum(keepdims=True)}
        to_pooled = slope[:, None] * self.weights["out"]
        to_focus = np.einsum("ns,nws->nw", to_pooled, states)
        to_score = focus * (to_focus - (focus * to_focus).sum(axis=1, keepdims=True))
        found["attention"] = np.einsum("nw,nws->s", to_score, states)
        to_states = focus[:, :, None] * to_pooled[:, None] + to_score[:, :, None] * self.weights["attention"]
        size = self.hidden
        found["inputs"] = np.zeros_like(inputs)
        for i, side in enumerate(("forward", "backward")):
            state_weights = self.weights[f"{side}_state"]
            to_given = np.zeros((*inputs.shape[:2], 3 * size), dtype=np.float32)
            to_weights = np.zeros_like(state_weights)
            carried = np.zeros((len(inputs), size), dtype=np.float32)
            for at, state, gates, candidate in reversed(traces[side]):
                carried = carried + to_states[:, at, i * size : (i + 1) * size]
                seen = mask[:, at, None]
                update, reset = gates[:, :size] * seen, gates[:, size:]
                to_candidate = carried * update * (1 - candidate**2)
                to_reset_state = to_candidate @ state_weights[:, 2 * size :].T
                to_gates = np.concatenate([carried * (candidate - state) * seen, to_reset_state * state], axis=1) * gates * (1 - gates)
                to_given[:, at] = np.concatenate([to_gates, to_candidate], axis=1)
                to_weights[:, : 2 * size] += state.T @ to_gates
                to_weights[:, 2 * size :] += (reset * state).T @ to_candidate
                carried = carried * (1 - update) + to_reset_state * reset + to_gates @ state_weights[:, : 2 * size].T
            found |= {f"{side}_in": np.einsum("nwi,nwg->ig", inputs, to_given), f"{side}_state": to_weights, f"{side}_bias": to_given.sum(axis=(0, 1))}
            found["inputs"] += to_given @ self.weights[f"{side}_in"].T
        return found


class Adam:
    """Changes weights in place by their slopes, each at a pace of its own.

    Weights whose slopes stay far below `floor` hardly change.
    """

    def __init__(self, weights: dict[str, np.ndarray], floor: float = 1e-6):
        self.weights, self.floor, self.steps = weights, floor, 0
        self.first, self.second = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))

    def step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, value in self.weights.items():
            self.first[name] = 0.9 * self.first[name] + 0.1 * slopes[name]
            self.second[name] = 0.99 * self.second[name] + 0.01 * slopes[name] ** 2
            change = self.first[name] / (1 - 0.9**self.steps) / (np.sqrt(self.second[name] / (1 - 0.99**self.steps)) + self.floor)
            value -= (rate * change).astype(value.dtype)
