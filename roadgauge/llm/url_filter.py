"""URL allowlist and blocklist filtering, backed by sorted digest arrays.

Each URL needs one lookup per combination of host suffix and path prefix, limited to the prefix
lengths that occur in the rules. Pages are never shuffled, so even a host with a third of all pages
causes no skew. A list too large for one file is sharded and applied in one pass per shard, so a
task never holds more than one shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadgauge.llm.batches import slice_batches
from roadgauge.llm.digest_array import SHARD_BYTES, DigestArray, write_digest_arrays
from roadgauge.sources.scratch import materialize, create_scratch_folder

_URL_PATTERN = "'://([^/?#]*)([^?#]*)'"
_URL_SLICE_BYTES = 1 << 16


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: DataFrame | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_word`` per page.

    The host follows the first ``://`` of the ``url``, with A-Z lowercased; the path follows the
    host and excludes the query and fragment. A rule (``host``, ``path``, ``verdict``) matches its
    host and all subdomains when its path is a prefix of the URL's. The longest rule takes
    precedence, with ties broken by the longer host, and ``block`` overrides ``allow`` for duplicate
    rules. If no rule matches, a page is blocked when its host, split on dots and hyphens, contains
    a ``word`` from ``blocked_words``.

    A null URL or one without ``://`` has an empty host and path, and is allowed. URLs may have any
    length. A null rule path is treated as empty; rules without a host or verdict are ignored. Rows
    with null or duplicate ids are evaluated independently. Other columns are ignored, and any input
    may be empty.
    """
    folder = create_scratch_folder(pages.sparkSession, "url_rules")
    shards = write_digest_arrays(
        materialize(_build_lookup_entries(rules, blocked_words)), folder, shard_bytes
    )
    host_sql = _ascii_lower_sql(f"regexp_extract(url, {_URL_PATTERN}, 1)")
    evaluated_pages = pages.selectExpr(
        "page_id",
        f"coalesce({host_sql}, '') AS host",
        f"coalesce(regexp_extract(url, {_URL_PATTERN}, 2), '') AS path",
        "0L AS rank",
        "binary(NULL) AS key",
        "false AS blocks",
    )
    for shard_index, shard in enumerate(shards):
        evaluated_pages = (
            materialize(evaluated_pages) if shard_index else evaluated_pages
        )
        evaluated_pages = evaluated_pages.mapInArrow(
            partial(_apply_shard, shard), evaluated_pages.schema
        )
    return evaluated_pages.withColumn("key", col("key").cast("string")).selectExpr(
        "page_id",
        "host",
        "path",
        "if(contains(key, '?'), replace(key, '?', ''), NULL) AS rule",
        "if(blocks, 'block', 'allow') AS verdict",
        "if(contains(key, '?'), NULL, key) AS blocked_word",
    )


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _build_lookup_entries(
    rules: DataFrame, blocked_words: DataFrame | None
) -> DataFrame:
    """Build one entry per lookup key. Rule keys are ``host?path``, as hosts never contain ``?``."""
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").selectExpr(
        f"{_ascii_lower_sql('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    entries = valid_rules.selectExpr(
        "binary(concat(host, '?', path)) AS key",
        "shiftleft(bigint(length(host) + length(path)), 32) + length(host) AS rank",
        "octet_length(path) AS path_bytes",
        """CASE verdict WHEN 'block' THEN true WHEN 'allow' THEN false
           ELSE raise_error(concat('a rule must allow or block, not ', verdict)) END AS blocks""",
    )
    if blocked_words is not None:
        valid_words = blocked_words.filter("word <> '' AND NOT contains(word, '?')")
        entries = entries.union(
            valid_words.selectExpr(
                f"binary({_ascii_lower_sql('word')})", "1L", "0", "true"
            )
        )
    return entries.groupBy("key", "rank", "path_bytes").agg(
        F.max("blocks").alias("blocks")
    )


def _build_lookup_keys(
    host: bytes, path: bytes, path_lengths: list[int], max_key_bytes: int
) -> list[bytes]:
    """Return lookup keys covering all words and rules up to ``max_key_bytes`` that match a URL."""
    labels = host[-max_key_bytes:].split(b".")
    host_suffixes = [b".".join(labels[start:]) for start in range(len(labels))]
    path_prefixes = [
        b"?" + path[:length] for length in path_lengths if length <= len(path)
    ]
    return re.split(rb"[.-]", host) + [
        host + path for host in host_suffixes for path in path_prefixes
    ]


def _apply_shard(
    shard: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update each page's best match if this shard contains one with higher precedence."""
    index = DigestArray.open(shard)
    path_lengths = index.entries["path_bytes"].unique().to_pylist()
    max_key_bytes = pc.max(pc.binary_length(index.entries["key"])).as_py()
    match_columns = ["rank", "key", "blocks"]
    for batch in slice_batches(batches, "host", _URL_SLICE_BYTES):
        urls = zip(
            *(
                batch[column].cast(pa.binary()).to_pylist()
                for column in ("host", "path")
            )
        )
        keys_by_page = [
            _build_lookup_keys(host, path, path_lengths, max_key_bytes)
            for host, path in urls
        ]
        page_indices = np.arange(len(batch))
        key_page_indices = np.repeat(page_indices, [len(keys) for keys in keys_by_page])
        entry_indices = index.find([key for keys in keys_by_page for key in keys])

        matches = index.entries.take(entry_indices[entry_indices >= 0])
        candidates = pa.record_batch(
            {
                column: pa.concat_arrays([batch[column], matches[column]])
                for column in match_columns
            }
            | {
                "page": np.concatenate(
                    [page_indices, key_page_indices[entry_indices >= 0]]
                )
            }
        ).sort_by([("page", "ascending"), ("rank", "descending"), ("key", "ascending")])
        best_matches = candidates.select(match_columns).take(
            np.searchsorted(candidates["page"].to_numpy(), page_indices)
        )
        yield pa.record_batch(
            [*batch.drop_columns(match_columns).columns, *best_matches.columns],
            batch.schema,
        )
