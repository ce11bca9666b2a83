"""Forward and backward passes of a bidirectional GRU with attention pooling.

The cell follows Cho et al. (EMNLP 2014) and the pooling follows Yang et al. (NAACL 2016). Arrays
have shape (step, feature, window), so each operation is vectorized across windows.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (("forward", 1), ("backward", -1))


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. The last input feature must be a constant 1 (the bias term)."""
    n_bidirectional = 2 * n_hidden
    shapes = {
        "attention": (n_hidden, n_bidirectional),
        "query": (n_hidden,),
        "output": (n_bidirectional,),
    }
    for name, _ in _DIRECTIONS:
        shapes[f"{name}_input"] = (3 * n_hidden, n_inputs)
        shapes[f"{name}_state"] = (3 * n_hidden, n_hidden)
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    return {
        name: np.float32(value) for name, value in (weights | {"bias": [0]}).items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: dict | None = None
) -> np.ndarray:
    """Compute each window's logit. Steps where ``mask`` is zero are padding and have no effect.

    If ``tape`` is given, the activations needed by ``compute_gradients`` are recorded in it.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = len(weights["query"])
    states = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    for (name, direction), direction_states in zip(
        _DIRECTIONS, np.split(states, 2, axis=1)
    ):
        state = np.zeros((n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps)[::direction]:
            input_proj = weights[f"{name}_input"] @ inputs[step]
            state_proj = weights[f"{name}_state"] @ state
            gates = sigmoid(input_proj[n_hidden:] + state_proj[n_hidden:])
            reset = gates[:n_hidden]
            update = gates[n_hidden:] * mask[step]
            candidate = np.tanh(input_proj[:n_hidden] + reset * state_proj[:n_hidden])
            if tape is not None:
                tape[name, step] = (
                    state,
                    reset,
                    update,
                    candidate,
                    state_proj[:n_hidden],
                )
            direction_states[step] = state = state + update * (candidate - state)

    keys = np.tanh(weights["attention"] @ states)
    attention = np.exp(weights["query"] @ keys) * mask
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)
    if tape is not None:
        tape["pooling"] = (states, keys, attention, step_logits - pooled)
    return pooled + weights["bias"]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, tape: dict, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``grad_logits`` and return the loss gradients for the weights and inputs."""
    states, keys, attention, centered_logits = tape["pooling"]
    grad_step_logits = (attention * grad_logits)[:, None]
    grad_scores = grad_step_logits * centered_logits[:, None]
    grad_keys = grad_scores * weights["query"][:, None] * (1 - keys**2)
    grad_weights = {name: np.zeros_like(value) for name, value in weights.items()} | {
        "bias": grad_logits.sum(keepdims=True),
        "output": (grad_step_logits * states).sum(axis=(0, 2)),
        "query": (grad_scores * keys).sum(axis=(0, 2)),
        "attention": (grad_keys @ states.mT).sum(axis=0),
    }
    grad_states = (
        grad_step_logits * weights["output"][:, None]
        + weights["attention"].T @ grad_keys
    )

    grad_inputs = np.zeros_like(inputs)
    for (name, direction), grad_direction_states in zip(
        _DIRECTIONS, np.split(grad_states, 2, axis=1)
    ):
        grad_state = 0
        for step in range(len(inputs))[::-direction]:
            prev_state, reset, update, candidate, candidate_state_proj = tape[
                name, step
            ]
            grad_state = grad_state + grad_direction_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_gates = [
                grad_candidate * candidate_state_proj * reset * (1 - reset),
                grad_state * (candidate - prev_state) * update * (1 - update),
            ]
            grad_input_proj = np.concatenate([grad_candidate, *grad_gates])
            grad_state_proj = np.concatenate([grad_candidate * reset, *grad_gates])
            grad_weights[f"{name}_input"] += grad_input_proj @ inputs[step].T
            grad_weights[f"{name}_state"] += grad_state_proj @ prev_state.T
            grad_inputs[step] += weights[f"{name}_input"].T @ grad_input_proj
            grad_state = (
                grad_state * (1 - update) + weights[f"{name}_state"].T @ grad_state_proj
            )
    return grad_weights, grad_inputs
