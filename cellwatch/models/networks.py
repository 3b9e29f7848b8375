"""The arithmetic of small recurrent networks on one batch of windows. It runs inside tasks.

Sequences are laid out as (step, value, window). Each cell function takes the layer's input already
multiplied by its kernel (the *drive*), which it may overwrite, and returns its states together with
a function that propagates their gradient back through time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

# With these, tanh(z * scale) * scale + shift is the sigmoid of an LSTM's gates and the tanh of g.
_GATE_SCALES = np.array([0.5, 0.5, 1, 0.5], np.float32).reshape(4, 1, 1)
_GATE_SHIFTS = 1 - _GATE_SCALES


class Layer(NamedTuple):
    """One layer. It reads the whole previous sequence, or its last step ``repeats`` times."""

    name: str
    kind: str
    inputs: int
    units: int
    repeats: int | None = None


def _lstm(drive: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Long short-term memory (Hochreiter and Schmidhuber, 1997); blocks i, f, g, o."""
    h = _zero_states(drive, recurrent)
    gates = drive.reshape(len(drive), 4, *h[0].shape)
    added, kept, squashed = np.empty((3, *h[1:].shape), drive.dtype)
    c = h[0]
    for t, z in enumerate(gates):
        if t:
            z += (recurrent.T @ h[t]).reshape(z.shape)
        z *= _GATE_SCALES
        np.tanh(z, out=z)
        z *= _GATE_SCALES
        z += _GATE_SHIFTS
        i, f, g, o = z
        c = np.multiply(f, c, out=kept[t]) + np.multiply(i, g, out=added[t])
        np.multiply(o, np.tanh(c, out=squashed[t]), out=h[t + 1])

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_gates = np.empty(gates.shape, drive.dtype)
        d_drive = d_gates.reshape(drive.shape)
        d_h = 0
        d_c = 0
        for t in reversed(range(len(drive))):
            i, f, g, o = gates[t]
            d_i, d_f, d_g, d_o = np.subtract(1, gates[t], out=d_gates[t])
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * (o - h[t + 1] * squashed[t])
            d_i *= d_c * added[t]
            d_f *= d_c * kept[t]
            np.multiply(d_c, i - added[t] * g, out=d_g)
            d_o *= d_h * h[t + 1]
            if t:
                d_h, d_c = recurrent @ d_drive[t], d_c * f
        return d_drive, _sum_outer_products(h[1:-1], d_drive[1:])

    return h[1:], backward


def _gru(drive: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Gated recurrent unit (Cho et al., 2014); blocks update, reset, candidate."""
    h, tape = _zero_states(drive, recurrent), []
    for t, z in enumerate(drive.reshape(len(drive), 3, *h[0].shape)):
        echo = (recurrent.T @ h[t]).reshape(z.shape)
        u, r = _sigmoid(z[:2] + echo[:2])
        n = np.tanh(z[2] + r * echo[2])
        h[t + 1] = u * h[t] + (1 - u) * n
        tape.append((u, r, n, echo[2]))

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_drive, d_echo = np.empty((2, *drive.shape), drive.dtype)
        d_h = 0
        for t, (u, r, n, h_n) in reversed(list(enumerate(tape))):
            d_h = d_h + d_states[t]
            d_n = d_h * (1 - u) * (1 - n * n)
            d_gates = [d_h * (h[t] - n) * u * (1 - u), d_n * h_n * r * (1 - r)]
            np.concatenate([*d_gates, d_n], out=d_drive[t])
            np.concatenate([*d_gates, d_n * r], out=d_echo[t])
            if t:
                d_h = d_h * u + recurrent @ d_echo[t]
        return d_drive, _sum_outer_products(h[:-1], d_echo)

    return h[1:], backward


def _rnn(drive: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Plain recurrence (Elman, 1990)."""
    h = _zero_states(drive, recurrent)
    for t, z in enumerate(drive):
        h[t + 1] = np.tanh(z + recurrent.T @ h[t])

    def backward(d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_drive, d_h = 1 - np.square(h[1:]), 0
        for t in reversed(range(len(drive))):
            d_drive[t] *= d_h + d_states[t]
            d_h = recurrent @ d_drive[t]
        return d_drive, _sum_outer_products(h[:-1], d_drive)

    return h[1:], backward


def _dense(drive: np.ndarray, _: None) -> tuple[np.ndarray, Callable]:
    return drive, lambda d_states: (d_states, None)


# Each kind of layer: its cell, and the number of blocks in its tensors' last axis.
_LAYER_TYPES = {
    "lstm": (_lstm, 4),
    "gru": (_gru, 3),
    "rnn": (_rnn, 1),
    "dense": (_dense, 1),
}


def _zero_states(drive: np.ndarray, recurrent: np.ndarray) -> np.ndarray:
    return np.zeros((len(drive) + 1, len(recurrent), drive.shape[2]), drive.dtype)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    # Written with tanh, which cannot overflow as an exponential can.
    return np.tanh(z * 0.5) * 0.5 + 0.5


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The outer products of matching vectors, summed over steps and windows."""
    left, right = (
        side.swapaxes(0, 1).reshape(side.shape[1], -1) for side in (left, right)
    )
    return left @ right.T


def get_tensor_shapes(layers: Sequence[Layer]) -> dict[str, tuple[int, ...]]:
    """The shape of every tensor of the network, by ``<layer>/<tensor>``."""
    shapes = {}
    for layer in layers:
        width = layer.units * _LAYER_TYPES[layer.kind][1]
        shapes[f"{layer.name}/kernel"] = (layer.inputs, width)
        if layer.kind != "dense":
            shapes[f"{layer.name}/recurrent_kernel"] = (layer.units, width)
        shapes[f"{layer.name}/bias"] = (width,)
    return shapes


def init_weights(layers: Sequence[Layer], seed: int) -> Weights:
    """Glorot-uniform kernels, orthogonal recurrent kernels and open forget gates.

    A dense layer starts at zero, so that an untrained forecaster predicts no deviation.
    """
    rng = np.random.default_rng(seed)
    weights = {
        path: np.zeros(shape, np.float32)
        for path, shape in get_tensor_shapes(layers).items()
    }
    for layer in layers:
        if layer.kind == "dense":
            continue
        kernel, recurrent = (
            weights[f"{layer.name}/{t}"] for t in ("kernel", "recurrent_kernel")
        )
        kernel[:] = rng.uniform(-1, 1, kernel.shape) * np.sqrt(6 / sum(kernel.shape))
        recurrent[:] = np.linalg.qr(rng.standard_normal(recurrent.shape).T).Q.T
        if layer.kind == "lstm":
            weights[f"{layer.name}/bias"][layer.units : 2 * layer.units] = 1
    return weights


def forward(
    layers: Sequence[Layer], weights: Weights, windows: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Run the network on (window, step, value) input.

    Returns the output in the same layout, and a function from its gradient to the weights'.
    """
    sequence = np.ascontiguousarray(windows.transpose(1, 2, 0))
    tape = []
    for layer in layers:
        source = sequence[-1:] if layer.repeats else sequence
        drive = weights[f"{layer.name}/kernel"].T @ source
        drive += weights[f"{layer.name}/bias"][:, np.newaxis]
        if layer.repeats:
            drive = np.repeat(drive, layer.repeats, axis=0)
        cell = _LAYER_TYPES[layer.kind][0]
        states, through_time = cell(
            drive, weights.get(f"{layer.name}/recurrent_kernel")
        )
        tape.append((layer, sequence, source, through_time))
        sequence = states

    def backward(d_output: np.ndarray) -> Weights:
        gradients = {}
        d_sequence = d_output.transpose(1, 2, 0)
        for layer, previous, source, through_time in reversed(tape):
            d_drive, d_recurrent = through_time(d_sequence)
            if layer.repeats:
                d_drive = d_drive.sum(axis=0, keepdims=True)
            if d_recurrent is not None:
                gradients[f"{layer.name}/recurrent_kernel"] = d_recurrent
            gradients[f"{layer.name}/kernel"] = _sum_outer_products(source, d_drive)
            gradients[f"{layer.name}/bias"] = d_drive.sum(axis=0).sum(axis=1)
            if layer is not layers[0]:
                d_sequence = np.zeros_like(previous)
                d_sequence[-len(source) :] = weights[f"{layer.name}/kernel"] @ d_drive
        return gradients

    return sequence.transpose(2, 0, 1), backward
