from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from cellwatch.llm.infill import FillInMiddle, SentinelTokens
from cellwatch.llm.queries import infill_examples
from cellwatch.llm.statements import INFILL_EXAMPLES_SQL
from tests.llm.samples import (
    run_corpus_sql,
    documents,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

ADDED_COLUMNS = ("n_units", "form", "output", "prefix", "middle", "suffix")


def reference_infill(doc_id, text, infill):
    """Compute the expected fill-in-the-middle columns by slicing a list of text units."""
    text, sentinels = text or "", infill.sentinels
    units = [match[0] for match in re.finditer(f"{infill.unit}|.", text, re.DOTALL)]
    hash_input = f"{infill.seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(hash_input.encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or h3 % 100 >= infill.percent
    ):
        return len(units), "plain", text, None, None, None
    start, end = sorted(h % (len(units) + 1) for h in (h1, h2))
    segments = [
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    ]
    prefix, middle, suffix = (
        sentinel + segment for sentinel, segment in zip(sentinels, segments)
    )
    if h4 % 100 < infill.spm_percent:
        return len(units), "spm", suffix + prefix + middle, *segments
    return len(units), "psm", prefix + suffix + middle, *segments


def make_special_token_rows():
    """Build edge-case rows with partial and full sentinels and regex or replacement special characters."""
    texts = [
        "a",
        "<",
        "<P",
        "S><",
        "<<M",
        "x<S>y",
        "$1 \\ ${prefix}",
        "\n\r \x85",
        "😀a😀",
    ]
    rows = [
        (-n - 1, texts[n % len(texts)], "en", "src", 0) for n in range(30 * len(texts))
    ]
    return [*make_edge_case_rows(), *rows, (2**63 - 1, "." * 400_000, "en", "src", 0)]


@pytest.mark.parametrize(
    "infill",
    [
        FillInMiddle(),
        FillInMiddle(
            100,
            50,
            7,
            unit=r"([^\n]+)\n?",
            sentinels=SentinelTokens("[$1]", "[\\m]", "[.s]"),
        ),
    ],
    ids=["words", "lines"],
)
def test_transform_matches_reference_and_round_trips(spark, infill):
    docs = with_conflicting_columns(
        documents(spark, make_special_token_rows()), *ADDED_COLUMNS
    )
    result_df = infill.transform(docs)
    assert result_df.columns == docs.columns
    expected = [
        (text or "", *reference_infill(doc_id, text, infill))
        for doc_id, text, *_ in make_special_token_rows()
    ]
    assert Counter(
        result_df.select(infill.restore(), *ADDED_COLUMNS).collect()
    ) == Counter(expected)


def test_form_distribution_matches_configured_rates(spark):
    result_df = FillInMiddle(60, 25).transform(
        make_documents_from_texts(spark, [generate_text("same", 9)] * 4000)
    )
    rates = {form: n / 4000 for form, n in result_df.groupBy("form").count().collect()}
    assert rates == pytest.approx({"plain": 0.4, "psm": 0.45, "spm": 0.15}, abs=0.025)


def test_plan_evaluates_each_regex_once_without_shuffle_or_python_udf(spark, small_dir):
    plan = get_physical_plan(infill_examples(spark, small_dir))
    assert plan.count("regexp_replace") == plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("prefix", ["<M>", "", "|P|"])
def test_rejects_ambiguous_sentinels(prefix):
    with pytest.raises(ValueError, match="sentinel"):
        FillInMiddle(sentinels=SentinelTokens(prefix))


def test_empty_input_returns_no_examples(spark):
    assert FillInMiddle().transform(documents(spark, [])).collect() == []


def test_infill_examples_match_sql_on_sample_corpus(spark, medium_dir):
    assert_same_rows(
        infill_examples(spark, medium_dir),
        run_corpus_sql(medium_dir, INFILL_EXAMPLES_SQL),
    )
