"""Tests that boilerplate detection by distinct site count is exact at any sketch precision."""

import pytest

from roadgauge.llm.boilerplate import (
    extract_line_occurrences,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.builders import row_multiset
from tests.llm.corpus import make_df


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [(n, "menu\nown line\nfooter\nmenu", None, "one site") for n in range(50)]
    rows += [
        (50, "footer\n\nshared", None, None),
        (51, " footer\r\nshared", None, "another"),
    ]
    cleaned = remove_boilerplate(make_df(spark, rows), min_sites=3)
    assert row_multiset(cleaned.selectExpr("text", "string(removed)")) == {
        ("menu\nown line\nmenu", "[2]"): 50,
        ("\nshared", "[0]"): 1,
        ("shared", "[0]"): 1,
    }


def test_spare_mirrors_preserves_mirrored_pages(spark):
    docs = make_df(
        spark,
        [(1, "a\n\nb", None, "x"), (2, "a\nb", None, "y"), (3, "a\nc"), (4, None)],
    )
    texts = dict(remove_boilerplate(docs, 2)["document.doc_id", "text"].collect())
    assert texts == {1: "", 2: "", 3: "c", 4: None}
    with_mirrors = remove_boilerplate(docs, 2, spare_mirrors=True)[
        "document.doc_id", "text"
    ]
    assert dict(with_mirrors.collect()) == {1: "a\n\nb", 2: "a\nb", 3: "c", 4: None}


def test_only_estimates_near_the_threshold_are_recounted(spark):
    site_counts = [5, *range(990, 1011), 4000]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            None,
            f"site {site}",
        )
        for site in range(4000)
    ]
    occurrences = extract_line_occurrences(make_df(spark, rows).repartition(4))
    boilerplate = find_boilerplate_lines(
        occurrences, min_sites=1000, sketch_bits=8
    ).collect()
    assert sorted(row.sites for row in boilerplate if row.exact) == list(
        range(1000, 1011)
    )
    assert [row.sites for row in boilerplate if not row.exact] == [
        pytest.approx(4000, rel=3 * 1.04 / 16)
    ]


def test_text_is_hashed_once_before_exploding_lines(spark, capsys):
    extract_line_occurrences(make_df(spark, [(1, "a\nb")]).repartition(1)).explain()
    after_explode, before_explode = capsys.readouterr().out.split("Generate")
    assert "sha2" in before_explode and "sha2" not in after_explode
