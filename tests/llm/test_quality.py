"""Test quality metrics against a Python reference and host verdicts against hand-computed priors."""

import re
from collections import Counter

import pytest

from roadgauge.llm import jobs
from roadgauge.llm.quality import evaluate_quality, compute_document_metrics
from tests.builders import row_multiset
from tests.llm.corpus import make_df, read_rows, words


def reference_metrics(text: str) -> tuple:
    tokens = re.findall(r"\S+", text, re.A)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.A)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    )


def host(name, num_passing: int, num_failing: int) -> list[tuple]:
    return [(1, words("w", 50), None, name)] * num_passing + [
        (2, words("w", 49), None, name)
    ] * num_failing


def test_metrics_match_reference_on_edge_case_corpus(spark, corpus_dir):
    verdicts = jobs.host_quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *reference_metrics(text or ""))
        for doc_id, text, *_ in read_rows(corpus_dir)
    ]
    assert Counter(row[:7] for row in verdicts) == Counter(expected)
    assert not any(row.kept and row.base_failed for row in verdicts)
    assert sum(row.kept for row in verdicts) > 0.7 * len(verdicts)


def test_blocks_host_only_with_sufficient_sample_size(spark):
    rows = [row for n in range(20) for row in host(f"usual {n}", 18, 2)]
    verdicts_df = evaluate_quality(
        make_df(spark, rows + host("farm", 20, 40) + host(None, 1, 2))
    )
    assert row_multiset(
        verdicts_df.where("host IN ('farm', '')")["host", "doc_id", "kept"]
    ) == {
        ("farm", 1, False): 20,
        ("farm", 2, False): 40,
        ("", 1, True): 1,
        ("", 2, False): 2,
    }


def test_prior_is_estimated_from_host_failure_rates(spark):
    # Rates 0.1 and 0.5 have mean 0.3 and variance 0.04, of which 0.021 is sampling variance.
    weight = 0.21 * 0.9 / 0.019 - 1
    verdicts_df = evaluate_quality(make_df(spark, host("a", 9, 1) + host("b", 5, 5)))
    expected = {
        "a": (1 + 0.3 * weight) / (10 + weight),
        "b": (5 + 0.3 * weight) / (10 + weight),
    }
    assert dict(verdicts_df["host", "host_failure_rate"].collect()) == pytest.approx(
        expected
    )


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, corpus_dir, capsys):
    compute_document_metrics(jobs.read_table(spark, corpus_dir)).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
