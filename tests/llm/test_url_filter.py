"""Test URL filtering against brute-force rule matching, and test the underlying digest arrays."""

from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from roadgauge.llm.batches import hash_words
from roadgauge.llm.digest_array import DigestArray, write_digest_arrays
from roadgauge.llm.url_filter import evaluate_urls
from roadgauge.sources.tables import literal_table
from tests.builders import row_multiset
from tests.llm.corpus import make_df

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_applies_longest_matching_rule_regardless_of_shard_count(spark, shard_bytes):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "ba", "é"], repeat=n)
    ]
    urls = list(product(hosts, ["", "/", "/x", "/x/", "/xé/y"]))
    rules = [(*url, rng.choice(["allow", "block"])) for url in rng.sample(urls, 30)]
    pages_df = make_df(
        spark, [(n, f"http://{h}{p}?q") for n, (h, p) in enumerate(urls)], "pages"
    )
    verdicts_df = evaluate_urls(
        pages_df, literal_table(spark, rules, RULES_SCHEMA), shard_bytes=shard_bytes
    )
    for row, (host, path) in zip(sorted(verdicts_df.collect()), urls, strict=True):
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert row[1:5] == (
            host,
            path,
            *max(matching_rules, default=(0, 0, None, "allow"))[2:],
        )


def test_null_conflicting_and_invalid_rules(spark):
    pages_df = make_df(spark, [(1, "http://a.example/")], "pages")

    def get_verdicts(*rules):
        return row_multiset(
            evaluate_urls(pages_df, literal_table(spark, rules, RULES_SCHEMA))[
                "rule", "verdict"
            ]
        )

    assert get_verdicts() == get_verdicts((None, "/", "block"), ("example", "/", None))
    conflicting_rules = ("EXAMPLE", None, "block"), ("example", "", "allow")
    assert get_verdicts(*conflicting_rules) == {("example", "block"): 1}
    with pytest.raises(PySparkException, match="allow or block"):
        get_verdicts(("example", "/", "perhaps"))


def test_digest_collisions_are_resolved_by_comparing_keys():
    # Simulate hash collisions by storing keys under the digests of other keys.
    digests = hash_words([b"listed", b"listed", b"listed", b"absent"])
    entries = pa.record_batch({"key": [b"x", b"y", b"listed", b"z"], "digest": digests})
    index = DigestArray(entries.sort_by("digest"))
    listed, absent, unknown = index.find([b"listed", b"absent", b"unknown"])
    assert (index.entries["key"][listed].as_py(), absent, unknown) == (
        b"listed",
        -1,
        -1,
    )


def test_digest_array_is_memory_mapped_without_copying(spark, tmp_path):
    keys_df = spark.range(50_000).selectExpr("binary(string(id)) AS key")
    (path,) = write_digest_arrays(keys_df, tmp_path.as_uri())
    allocated_before = pa.total_allocated_bytes()
    index = DigestArray.open(path)
    assert pa.total_allocated_bytes() - allocated_before < 10_000
    assert list(index.find([b"49999", b"50000"]) >= 0) == [True, False]
