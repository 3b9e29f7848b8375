"""Main content extraction from web pages, based on text density per line.

The markup is stripped and line lengths are summed over a short sliding window. The sum rises
sharply where the article begins and drops to zero where it ends, because an article is dense text
while its surroundings are links and layout (the line-block method; Chen, 2010). The non-zero span
with the highest total weight is the core of the article, which is then extended across short gaps
to neighbouring dense spans.

Markup hints adjust the weight of a line, so content with a misleading class name is still
extracted as long as no other text scores higher.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellwatch.llm.frames import map_texts
from cellwatch.llm.markup import BoilerplateLevel, Line, strip_markup

# Per-character weight for each boilerplate level, and the multiplier inside an article element.
_BOILERPLATE_WEIGHTS = {
    BoilerplateLevel.NONE: 1.0,
    BoilerplateLevel.HINTED: 1 / 4,
    BoilerplateLevel.NAMED: 1 / 256,
    BoilerplateLevel.DECLARED: 0.0,
}
_ARTICLE_WEIGHT = 8
# Minimum length, in multiples of ``surge``, for NAMED boilerplate to be accepted as the article.
_SURGES_TO_OVERRIDE_NAME = 4


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for the line-block method.

    ``window`` is the sliding window size in lines, so that many consecutive empty lines end a span.
    A span is dense if its window sum reaches ``surge`` characters. Dense spans separated by up to
    ``max_gap`` empty lines in total are merged, along with any sparse spans between them, such as
    tables and headings.
    """

    window: int = 3
    surge: int = 120
    max_gap: int = 16

    def __post_init__(self) -> None:
        if min(self.window, self.surge) < 1 or self.max_gap < 0:
            raise ValueError(
                "window and surge must be positive, and max_gap not negative"
            )

    def main_blocks(self, lines: Sequence[Line]) -> list[str]:
        """Return the text of each line that belongs to the main content."""
        # Link-only lines inside an article get a non-zero length, so link lists don't end a span.
        lengths = np.array([line.length + line.in_article for line in lines], np.int64)
        multipliers = np.array([_get_line_weight(line) for line in lines])
        if not (weights := lengths * multipliers).any():
            return []
        spans = surges_and_dives(weights, self.window)
        core = slice(*max(spans, key=lambda span: weights[slice(*span)].sum()))
        peak = core.start + weights[core].argmax()
        max_level = max(lines[peak].doubt, BoilerplateLevel.HINTED)
        if (
            max_level == BoilerplateLevel.NAMED
            and lengths[core].sum() < _SURGES_TO_OVERRIDE_NAME * self.surge
        ):
            return []

        # Filter out boilerplate lines first, so an inline ad or aside does not end the article.
        candidates = np.flatnonzero([line.doubt <= max_level for line in lines])
        relative_weights = (lengths * np.minimum(multipliers / multipliers[peak], 1))[
            candidates
        ]
        content_spans = self._extended(
            relative_weights, np.searchsorted(candidates, peak)
        )
        return [
            lines[i].text
            for start, end in content_spans
            for i in candidates[start:end]
            if lines[i].text
        ]

    def _extended(self, weights: np.ndarray, peak: int) -> list[tuple[int, int]]:
        """Return the span containing ``peak``, extended across short gaps to nearby dense spans."""
        spans = surges_and_dives(weights, self.window)
        window_sums = np.convolve(weights, np.ones(self.window))
        core_index = next(i for i, (_, end) in enumerate(spans) if peak < end)

        def find_boundary(span_indices: range) -> int:
            boundary, gap = core_index, 0
            for i in span_indices:
                earlier, later = sorted((spans[i - span_indices.step], spans[i]))
                if (gap := gap + later[0] - earlier[1]) > self.max_gap:
                    break
                if window_sums[slice(*spans[i])].max() >= self.surge:
                    boundary, gap = i, 0
            return boundary

        first = find_boundary(range(core_index - 1, -1, -1))
        last = find_boundary(range(core_index + 1, len(spans)))
        return spans[first : last + 1]


def extract_main_text(
    pages: DataFrame,
    settings: LineBlockSettings = LineBlockSettings(),
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's main content blocks, in order, joined by blank lines.

    HTML entities are decoded, and whitespace within a block is collapsed to a single space. If
    spans tie on weight, the first is the core. Null, empty and boilerplate-only pages produce an
    empty string. Unclosed and unmatched tags are tolerated, and there is no limit on page length or
    nesting depth.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        parsed_pages = map(strip_markup, documents.to_pylist())
        return pa.array(
            ["\n\n".join(settings.main_blocks(lines)) for lines in parsed_pages], "str"
        )

    return pages.withColumn("text", map_texts(extract_batch, html_col, "string"))


def surges_and_dives(lengths: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` line range of each span with a non-zero window sum."""
    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    edges = np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
    return list(
        zip(edges[::2].tolist(), (edges[1::2] - window + 1).tolist(), strict=True)
    )


def _get_line_weight(line: Line) -> float:
    return _BOILERPLATE_WEIGHTS[line.doubt] * (
        _ARTICLE_WEIGHT if line.in_article else 1
    )
