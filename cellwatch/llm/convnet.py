"""A one-layer convolutional network over hashed word embeddings, with max pooling (Kim, 2014)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cellwatch.llm.frames import iter_text_slices
from cellwatch.llm.words import RaggedArray, sizes_to_offsets, split_terms

Weights = dict[str, np.ndarray]

# A word embedding is the sum of four rows of the embedding table. Two are indexed by the full word,
# so a single hash collision cannot make two words identical. Two are indexed by prefixes, which
# inflected forms share. Each index is derived by multiplying a hash by one of these odd constants.
_STEM_BYTES = (4, 6)
_ROW_MULTIPLIERS = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
)

_POSITIONS_PER_BATCH = 2**13
_MIN_DOCUMENTS = 5
_PRIOR_DOCUMENTS = 2


@dataclass(frozen=True)
class ConvSettings:
    """Architecture and training hyperparameters. ``filters`` is the number of filters per width."""

    table_bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    epochs: int = 6
    batch_size: int = 16
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    embedding_scale: float = 0.05
    seed: int = 0


def compute_embedding_indices(texts: pa.Array, table_bits: int) -> RaggedArray:
    """Return the hashed embedding indices for each word of each text."""
    terms = split_terms(texts)
    word_hashes = terms.hashes()
    hashes = (
        word_hashes.values,
        word_hashes.values,
        *(terms.hashes(size).values for size in _STEM_BYTES),
    )
    indices = np.empty((len(word_hashes.values), len(hashes)), np.int32)
    for column, (values, multiplier) in enumerate(
        zip(hashes, _ROW_MULTIPLIERS, strict=True)
    ):
        indices[:, column] = values * np.uint64(multiplier) >> np.uint64(
            64 - table_bits
        )
    return RaggedArray(indices, word_hashes.offsets)


def predict(weights: Weights, encoded_texts: RaggedArray) -> np.ndarray:
    """Return the probability of label 1 for each text encoded by ``compute_embedding_indices``."""
    indices, offsets = _pad_texts(weights, encoded_texts)
    pooled = np.full(
        (len(weights["bias"]), len(encoded_texts)), -np.inf, weights["bias"].dtype
    )
    for start in range(0, offsets[-1], _POSITIONS_PER_BATCH):
        end = min(start + _POSITIONS_PER_BATCH, offsets[-1])
        first, last = np.searchsorted(offsets, [start, end - 1], side="right") - 1
        batch_offsets = np.maximum(offsets[first : last + 1] - start, 0)
        _, feature_maps = _convolve(
            weights, indices[start : end + len(weights["filters"]) - 1]
        )
        running_max = pooled[:, first : last + 1]
        np.maximum(
            running_max,
            np.maximum.reduceat(feature_maps, batch_offsets, axis=1),
            out=running_max,
        )
    return _classify(weights, pooled.T)[1]


def fit(texts: pa.Array, labels: np.ndarray, settings: ConvSettings) -> Weights:
    """Minimize the log loss, using Adam for the dense weights and SGD for the embedding table.

    SGD updates a word in proportion to how often max pooling selects it, which avoids overfitting
    to rare words. If the labels contain only one class, training is skipped and the network
    predicts the smoothed class prior.
    """
    rng = np.random.default_rng(settings.seed)
    encoded_texts = _compute_embedding_indices_chunked(texts, settings.table_bits)
    weights, filter_mask = _init_weights(encoded_texts, labels, settings, rng)
    if labels.all() or not labels.any():
        weights["output"][:] = 0
        weights["intercept"][:] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 1))
        return weights
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    step = 0
    n_batches = -(-len(texts) // settings.batch_size)
    for _ in range(settings.epochs):
        for batch in np.array_split(rng.permutation(len(texts)), n_batches):
            dense_grads, indices, embedding_grads = compute_gradients(
                weights, encoded_texts.take(batch), labels[batch]
            )
            dense_grads["filters"] *= filter_mask
            decay = 1 - step / (settings.epochs * n_batches)
            step += 1
            for name, grad in dense_grads.items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-7
                step_size = decay * settings.learning_rate / (1 - 0.9**step)
                weights[name] -= step_size * first_moments[name] / denominator
            np.subtract.at(
                weights["table"],
                indices,
                decay * settings.embedding_rate * embedding_grads,
            )
            weights["table"][-1] = 0
    return weights


def compute_gradients(
    weights: Weights, encoded_texts: RaggedArray, labels: np.ndarray
) -> tuple[Weights, np.ndarray, np.ndarray]:
    """Compute the gradients of the mean log loss.

    Returns the dense gradients, the embedding table indices to update, and their sparse gradients.
    """
    indices, offsets = _pad_texts(weights, encoded_texts)
    embeddings, feature_maps = _convolve(weights, indices)
    max_positions = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(offsets)
        ]
    )
    hidden, probabilities = _classify(
        weights, feature_maps[np.arange(len(feature_maps)), max_positions]
    )
    logit_grads = ((probabilities - labels) / len(labels)).astype(hidden.dtype)
    pooled_grads = np.outer(logit_grads, weights["output"]) * (hidden > 0)
    windows = max_positions[..., None] + np.arange(len(weights["filters"]))
    dense_grads = {
        "intercept": logit_grads.sum(keepdims=True),
        "output": logit_grads @ hidden,
        "bias": pooled_grads.sum(axis=0),
        "filters": np.einsum("bf,bftd->tfd", pooled_grads, embeddings[windows]),
    }
    embedding_grads = np.einsum("bf,tfd->bftd", pooled_grads, weights["filters"])
    return (
        dense_grads,
        indices[windows][hidden > 0],
        embedding_grads[hidden > 0][:, :, None],
    )


def _pad_texts(
    weights: Weights, encoded_texts: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the table indices with padding around each text, and each text's window offset."""
    pad_width = len(weights["filters"])
    pad_positions = np.repeat(encoded_texts.offsets, pad_width)[:-1]
    indices = np.insert(
        weights["places"].take(encoded_texts.values),
        pad_positions,
        len(weights["table"]) - 1,
        axis=0,
    )
    return indices, encoded_texts.offsets + pad_width * np.arange(
        len(encoded_texts) + 1
    )


def _convolve(weights: Weights, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word embeddings and the feature map of each filter."""
    embeddings = weights["table"].take(indices.T, axis=0).sum(axis=0)
    width, n_filters, dimensions = weights["filters"].shape
    windows = np.lib.stride_tricks.sliding_window_view(
        embeddings.ravel(), width * dimensions
    )
    filters = weights["filters"].transpose(1, 0, 2).reshape(n_filters, -1)
    return embeddings, filters @ np.ascontiguousarray(windows[::dimensions]).T


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(pooled + weights["bias"], 0)
    logits = (hidden * weights["output"]).sum(axis=1, dtype=np.float64) + weights[
        "intercept"
    ]
    return hidden, np.exp(-np.logaddexp(0, -logits))


def _compute_embedding_indices_chunked(texts: pa.Array, table_bits: int) -> RaggedArray:
    """Run ``compute_embedding_indices`` chunk by chunk, filling a single preallocated array."""
    chunks = list(iter_text_slices(texts))
    offsets = sizes_to_offsets(
        np.concatenate([np.diff(split_terms(texts[chunk]).offsets) for chunk in chunks])
    )
    indices = np.empty((offsets[-1], len(_ROW_MULTIPLIERS)), np.int32)
    for chunk in chunks:
        indices[offsets[chunk.start] : offsets[chunk.stop]] = compute_embedding_indices(
            texts[chunk], table_bits
        ).values
    return RaggedArray(indices, offsets)


def _init_weights(
    encoded_texts: RaggedArray,
    labels: np.ndarray,
    settings: ConvSettings,
    rng: np.random.Generator,
) -> tuple[Weights, np.ndarray]:
    """Return the initial weights and a mask that limits each filter to its width.

    Max pooling backpropagates to only one window per filter, so random initialization is unlikely
    to find the one predictive word in a thousand. The first embedding dimension is therefore
    initialized from each row's log odds ratio for label 1, and every second filter is initialized
    to detect that dimension (Li et al., 2017).
    """
    counts = np.zeros((2, 1 << settings.table_bits), np.int32)
    for indices, label in zip(encoded_texts, labels, strict=True):
        counts[int(label), indices] += 1
    # Indices too rare to learn from all map to the last table row, which is a zero vector.
    frequent_indices = np.flatnonzero(
        (counts[0] + counts[1] >= _MIN_DOCUMENTS) | (counts[1] > 1)
    )
    index_map = np.full(counts.shape[1], len(frequent_indices), np.int32)
    index_map[frequent_indices] = np.arange(len(frequent_indices))
    table = rng.normal(
        0, settings.embedding_scale, (len(frequent_indices) + 1, settings.dimensions)
    )
    table[:-1, 0] = _log_odds_lower_bound(*counts[:, frequent_indices], labels) / len(
        _ROW_MULTIPLIERS
    )
    table[-1] = 0

    widths = np.repeat(settings.widths, settings.filters)
    filter_mask = (np.arange(widths.max())[:, None] < widths)[..., None]
    filters = (
        rng.normal(0, 0.1, (*filter_mask.shape[:2], settings.dimensions)) * filter_mask
    )
    is_detector = np.arange(len(widths)) % 2 == 0
    filters[rng.integers(widths), np.arange(len(widths)), 0] = is_detector
    weights = {
        "table": table,
        "filters": filters,
        "bias": -rng.uniform(0, 1, len(widths)) * is_detector,
        "output": np.where(
            is_detector, 10 / is_detector.sum(), rng.normal(0, 0.3, len(widths))
        ),
        "intercept": np.array([-3.0]),
    }
    return {name: w.astype(np.float32) for name, w in weights.items()} | {
        "places": index_map
    }, filter_mask


def _log_odds_lower_bound(
    neg_counts: np.ndarray, pos_counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each row's log odds ratio for label 1 minus two standard errors, clipped at zero."""
    prior = (labels.sum() + 1) / (len(labels) + 2)
    pos_counts = pos_counts + _PRIOR_DOCUMENTS * prior
    neg_counts = neg_counts + _PRIOR_DOCUMENTS * (1 - prior)
    log_odds = np.log(pos_counts / neg_counts * (1 - prior) / prior)
    return np.maximum(log_odds - 2 * np.sqrt(1 / pos_counts + 1 / neg_counts), 0)
