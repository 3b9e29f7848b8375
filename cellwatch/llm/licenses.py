"""Detect license text anywhere in a document, even if it was reflowed or lightly edited.

Each text is split into sliding windows with 50% overlap, using one window size per template size
class, so every occurrence is fully contained in some window. MinHash LSH retrieves the candidate
templates for each window, and exact shingle containment verifies them. A match implies a lower
bound on the Jaccard similarity of window and template, which determines the number of LSH bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import map_texts
from cellwatch.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from cellwatch.llm.words import RaggedArray, splitmix64, shingles, split_terms

SHINGLE_WORDS = 3
# Maximum length of a match relative to its template, to allow for inserted words.
MAX_SPAN_RATIO = 1.25

_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)
_ROWS_PER_BAND = 2
_WINDOWS_PER_BATCH = 512
_FILTER_SHIFT = np.uint64(44)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    text: str = "text",
) -> DataFrame:
    """Add ``license_matches`` and ``licenses``, the sorted names of the detected licenses.

    A template matches if a span at most 25% longer than the template contains at least
    ``min_containment`` of its three-word shingles. The span must include every shingle that ends in
    a number, so that the license version matches. Case and punctuation are ignored. The false
    negative rate is at most ``miss_probability``, and there are no false positives.

    Each template reports its best match (the earliest on ties) with its ``containment`` and code
    point range ``[start, end)``. A match is excluded from ``licenses`` if it overlaps one with
    higher containment, so that similarly worded licenses are not reported as well. Null and empty
    texts produce empty arrays.
    """
    index = _TemplateIndex(templates, min_containment, miss_probability)
    is_superseded = (
        "o.containment > m.containment AND o.start < m.end AND m.start < o.end"
    )
    best_matches = f"filter(license_matches, m -> NOT exists(license_matches, o -> {is_superseded}))"
    return docs.withColumn(
        "license_matches", map_texts(index.scan, text, _MATCHES_SCHEMA)
    ).withColumn(
        "licenses", F.expr(f"sort_array(array_distinct({best_matches}.license))")
    )


def compute_min_bands(similarity: float, miss_probability: float) -> int:
    """Return the minimum LSH band count for at most ``miss_probability`` at this ``similarity``."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


class _CompiledTemplate(NamedTuple):
    """A template's distinct shingles and match criteria.

    A match must contain at least ``needed`` shingles within ``reach`` positions, including all
    those flagged in ``required``.
    """

    number: int
    license: str
    shingles: np.ndarray
    required: np.ndarray
    needed: int
    reach: int

    def best_stretch(self, window: np.ndarray) -> tuple[int, int, int]:
        """Return the best span's distinct shingle count and its first and last hit positions."""
        shingle_ids = np.searchsorted(self.shingles, window) % len(self.shingles)
        hits = np.flatnonzero(self.shingles[shingle_ids] == window)
        # Count a hit only in spans that contain it but not the previous hit of the same shingle.
        deltas = np.zeros((len(window) + 1, 2), np.int64)
        last_seen = {}
        for hit, shingle_id in zip(
            hits.tolist(), shingle_ids[hits].tolist(), strict=True
        ):
            delta = 1, self.required[shingle_id]
            deltas[max(last_seen.get(shingle_id, -1), hit - self.reach) + 1] += delta
            deltas[hit + 1] -= delta
            last_seen[shingle_id] = hit
        counts, n_required = deltas.cumsum(axis=0).T
        counts = counts * (n_required == self.required.sum())
        start = counts.argmax()
        span_hits = hits[(hits >= start) & (hits < start + self.reach)]
        return (
            int(counts[start]),
            int(span_hits.min(initial=len(window))),
            int(span_hits.max(initial=0)),
        )


class _SizeClass:
    """LSH band index for the templates that fit in ``stride`` shingles (half a window)."""

    def __init__(
        self, stride: int, patterns: list[_CompiledTemplate], miss_probability: float
    ) -> None:
        min_similarity = min(
            p.needed / (2 * stride + len(p.shingles) - p.needed) for p in patterns
        )
        n_hashes = _ROWS_PER_BAND * compute_min_bands(min_similarity, miss_probability)
        self._stride, self._patterns = stride, patterns
        self._multipliers = splitmix64(
            np.arange(1, n_hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        self._shingles = np.unique(np.concatenate([p.shingles for p in patterns]))
        keys = np.concatenate([self._band_keys(p.shingles[None]) for p in patterns])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = order // keys.shape[1]

    def candidates(
        self, texts: RaggedArray, hits: np.ndarray
    ) -> Iterator[tuple[int, slice, _CompiledTemplate]]:
        """Yield (row, slice of ``texts.values``, template) for band collisions, in text order."""
        all_starts = self._window_starts(texts, hits)
        for batch_start in range(0, len(all_starts), _WINDOWS_PER_BATCH):
            starts = all_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            rows = np.searchsorted(texts.offsets, starts, side="right") - 1
            ends = np.minimum(starts + 2 * self._stride, texts.offsets[rows + 1])
            positions = np.minimum(
                starts[:, None] + np.arange(2 * self._stride), ends[:, None] - 1
            )
            keys = self._band_keys(texts.values[positions])
            low, high = (
                np.searchsorted(self._keys, keys, side) for side in ("left", "right")
            )
            collisions = np.zeros((len(starts), len(self._patterns)), bool)
            for offset in range((high - low).max()):
                window, band = np.nonzero(low + offset < high)
                collisions[window, self._owners[low[window, band] + offset]] = True
            for window, pattern_idx in np.argwhere(collisions):
                yield rows[window], slice(starts[window], ends[window]), self._patterns[
                    pattern_idx
                ]

    def _window_starts(self, texts: RaggedArray, hits: np.ndarray) -> np.ndarray:
        """Return window start offsets, skipping windows with too few template shingles to match."""
        hits = hits[np.isin(texts.values[hits], self._shingles)]
        text_starts = texts.offsets[
            np.searchsorted(texts.offsets, hits, side="right") - 1
        ]
        curr_starts = hits - (hits - text_starts) % self._stride
        prev_starts = curr_starts[curr_starts > text_starts] - self._stride
        starts, counts = np.unique(
            np.concatenate([prev_starts, curr_starts]), return_counts=True
        )
        return starts[counts >= min(pattern.needed for pattern in self._patterns)]

    def _band_keys(self, windows: np.ndarray) -> np.ndarray:
        minima = windows[:, :1] * self._multipliers
        for column in windows.T[1:]:
            np.minimum(minima, column[:, None] * self._multipliers, out=minima)
        return minima.reshape(len(windows), _ROWS_PER_BAND, -1).sum(axis=1)


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_containment: float,
        miss_probability: float,
    ) -> None:
        if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "min_containment and miss_probability must lie between 0 and 1"
            )
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        terms = split_terms(template_texts)
        shingled = shingles(terms.hashes(), SHINGLE_WORDS)
        starts_with_digit = np.array(
            [terms.data[pos : pos + 1].isdigit() for pos in terms.starts], bool
        )
        is_number = RaggedArray(starts_with_digit, terms.offsets)
        by_stride = defaultdict(list)
        for i, (template, sequence) in enumerate(zip(templates, shingled, strict=True)):
            if not len(sequence):
                raise ValueError(f"{template} has fewer than {SHINGLE_WORDS} words")
            distinct = np.unique(sequence)
            max_span = math.ceil(MAX_SPAN_RATIO * len(sequence))
            min_hits = math.ceil(round(min_containment * len(distinct), 9))
            required = np.isin(distinct, sequence[is_number[i][SHINGLE_WORDS - 1 :]])
            pattern = _CompiledTemplate(
                i, template.license, distinct, required, min_hits, max_span
            )
            by_stride[1 << (max_span - 1).bit_length()].append(pattern)
        self._classes = [
            _SizeClass(*group, miss_probability) for group in by_stride.items()
        ]
        self._maybe_known = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        self._maybe_known[shingled.values >> _FILTER_SHIFT] = True

    def scan(self, texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        hashes = words.hashes()
        shingled = shingles(hashes, SHINGLE_WORDS)
        matches = [[] for _ in range(len(texts))]
        for row, pattern, count, first, last in self._best_occurrences(shingled):
            word_offset = hashes.offsets[row] - shingled.offsets[row]
            span = words.code_point_span(
                row, first + word_offset, last + word_offset + SHINGLE_WORDS - 1
            )
            matches[row].append((pattern.license, count / len(pattern.shingles), *span))
        sorted_matches = [
            sorted(row_matches, key=lambda match: (match[2:], match))
            for row_matches in matches
        ]
        fields = {
            "license": "string",
            "containment": "double",
            "start": "int64",
            "end": "int64",
        }
        return pa.array(sorted_matches, pa.list_(pa.struct(fields)))

    def _best_occurrences(
        self, texts: RaggedArray
    ) -> list[tuple[int, _CompiledTemplate, int, int, int]]:
        hits = np.flatnonzero(
            self._maybe_known[(texts.values >> _FILTER_SHIFT).view(np.int64)]
        )
        best_counts, best_matches = {}, {}
        for size_class in self._classes:
            for row, window, pattern in size_class.candidates(texts, hits):
                count, first, last = pattern.best_stretch(texts.values[window])
                key = row, pattern.number
                if count > best_counts.get(key, pattern.needed - 1):
                    best_counts[key] = count
                    best_matches[key] = (
                        row,
                        pattern,
                        count,
                        window.start + first,
                        window.start + last,
                    )
        return list(best_matches.values())
