"""Fill-in-the-middle (FIM): move a span to the end of a text to train a model on infilling.

A text of n units is split at unit offsets a and b (Bavarian et al., 2022). Each row gets its own
regex, with three groups that capture ``unit{a}``, ``unit{b-a}`` and the remainder. A single
replacement reorders the groups and inserts the sentinel tokens. The quantifiers are possessive, so
matching is iterative and long texts cannot overflow the stack. The transform needs no shuffle and
runs entirely in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.frames import temp_column_name, sanitize_text

PLAIN = "plain"
# Segment order for each FIM format. The middle always comes last.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_RANDOM_HEX_DIGITS = 8


class SentinelTokens(NamedTuple):
    """The tokens that mark the start of each segment."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, with the suffix first in ``spm_percent`` of those.

    Texts are split at unit boundaries. A unit is a match of the Java regex ``unit``, which must not
    match the empty string, or otherwise a single code point. Sampling depends only on ``seed`` and
    the row id, so reruns and task retries are deterministic. Use a different seed for each epoch.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    unit: str = "[A-Za-z]+"
    sentinels: SentinelTokens = SentinelTokens()

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        if _are_sentinels_ambiguous(self.sentinels):
            raise ValueError(
                "no sentinel may contain another, or end as any of them begins"
            )

    def transform(
        self, docs: DataFrame, text: str = "text", id_column: str = "doc_id"
    ) -> DataFrame:
        """Add ``n_units``, ``form`` (plain, psm or spm), ``output`` and the three segment columns.

        A text stays plain if it is not sampled, is null or empty, or already contains a sentinel.
        Its output is then the text itself (empty for null), and its ``prefix``, ``middle`` and
        ``suffix`` are null. If the split points coincide, the middle is empty. Duplicate rows are
        split identically, and a null id is treated as an empty string for sampling.
        """
        clean_text = sanitize_text(text)
        digest_col = temp_column_name()
        seeded_id = F.concat_ws(
            "", F.lit(f"{self.seed}:"), F.col(id_column).cast("string")
        )
        rand_a, rand_b, rand_fim, rand_spm = (
            _random_from_digest(F.col(digest_col), i) for i in range(4)
        )
        split_points = (
            rand_a % (F.col("n_units") + 1),
            rand_b % (F.col("n_units") + 1),
        )

        is_plain = (F.col("n_units") == 0) | (rand_fim % 100 >= self.percent)
        for sentinel in self.sentinels:
            is_plain |= clean_text.contains(sentinel)
        form = (
            F.when(is_plain, PLAIN)
            .when(rand_spm % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        fim_text = F.regexp_replace(
            clean_text, self._pattern(*split_points), self._replacement(F.col("form"))
        )
        return (
            docs.withColumn(digest_col, F.sha2(seeded_id, 256))
            .withColumn(
                "n_units",
                F.regexp_count(clean_text, F.lit(self._one_unit)).cast("long"),
            )
            .withColumn("form", form)
            .withColumn(
                "output", F.when(F.col("form") == PLAIN, clean_text).otherwise(fim_text)
            )
            .withColumns(self.pieces("output", "form"))
            .drop(digest_col)
        )

    def pieces(self, output: str, form: str) -> dict[str, Column]:
        """Parse ``prefix``, ``middle`` and ``suffix`` from an output; null for plain rows."""
        tokens = self.sentinels._asdict()

        def extract_segment(segment: str, layout: tuple[str, ...]) -> Column:
            tail = F.substring_index(output, tokens[segment], -1)
            next_segments = layout[layout.index(segment) + 1 :]
            return (
                F.substring_index(tail, tokens[next_segments[0]], 1)
                if next_segments
                else tail
            )

        return {
            segment: _select_by_layout(
                F.col(form),
                {
                    name: extract_segment(segment, layout)
                    for name, layout in LAYOUTS.items()
                },
            )
            for segment in tokens
        }

    def restore(self, output: str = "output", form: str = "form") -> Column:
        """Reconstruct the original text from the ``output`` and ``form`` columns."""
        reassembled = F.concat(*self.pieces(output, form).values())
        return F.when(F.col(form) == PLAIN, F.col(output)).otherwise(reassembled)

    @property
    def _one_unit(self) -> str:
        return f"(?>{self.unit}|(?s:.))"

    def _pattern(self, split_a: Column, split_b: Column) -> Column:
        return F.concat(
            F.lit(rf"\A(?<prefix>{self._one_unit}{{"),
            F.least(split_a, split_b).cast("string"),
            F.lit(f"}}+)(?<middle>{self._one_unit}{{"),
            F.abs(split_a - split_b).cast("string"),
            F.lit("}+)(?<suffix>(?s:.*+))"),
        )

    def _replacement(self, form: Column) -> Column:
        escaped = {
            n: re.sub(r"[\\$]", r"\\\g<0>", s)
            for n, s in self.sentinels._asdict().items()
        }
        templates = {
            name: F.lit(
                "".join(f"{escaped[segment]}${{{segment}}}" for segment in layout)
            )
            for name, layout in LAYOUTS.items()
        }
        return _select_by_layout(form, templates)


def _random_from_digest(digest: Column, index: int) -> Column:
    digits = F.substring(digest, index * _RANDOM_HEX_DIGITS + 1, _RANDOM_HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("long")


def _select_by_layout(form: Column, values: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(form == name, value) for name, value in values.items()))


def _are_sentinels_ambiguous(sentinels: SentinelTokens) -> bool:
    """Check whether a sentinel contains another, or could partially overlap any sentinel."""
    return any(a in b for a, b in permutations(sentinels, 2)) or any(
        b.startswith(a[start:])
        for a, b in product(sentinels, repeat=2)
        for start in range(1, len(a))
    )
