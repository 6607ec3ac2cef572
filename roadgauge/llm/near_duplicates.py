"""Near-duplicate detection using b-bit MinHash candidates verified on full shingle sets.

Documents with identical shingle sets collapse into one *node*, and nodes with the same band key
share an LSH *bucket*. A skewed bucket may hold a third of the corpus, so its pairs are never
enumerated. Two passes find the same groups as an all-pairs comparison:

1. Compare every member with its bucket's leader (smallest node). This links nearly all duplicates.
2. In buckets that still contain multiple groups, compare the members outside the largest group
   with all members of other groups.

Near duplicates collide in many buckets. Buckets with the same leader or largest group are therefore
merged into one candidate group (the ``crowd`` column), in which ``tiles`` compares each pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
)

from roadgauge.llm.documents import with_decisions
from roadgauge.llm.minhash import MinHash
from roadgauge.llm.tiles import link_candidate_groups, prune_unlinkable_members
from roadgauge.operators.components import connected_components
from roadgauge.operators.joins import dimension_join, salted_join, shuffle_join
from roadgauge.sources.scratch import materialize


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, etc.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. Documents are linked if their
    shingle sets meet the similarity threshold. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if it equals the document's own id.

    Null or blank texts have no shingles and no links. Texts are never truncated. Null ids sort
    last, so they are chosen only if the group has no other id. Duplicate rows count as duplicates
    of each other and are all returned; ``survivor`` is still true for exactly one row per group.
    Other columns are ignored, and empty input produces empty output.
    """
    signatures = materialize(
        minhash.sign(docs).withColumn("row", monotonically_increasing_id())
    )
    by_set = signatures.filter("n_shingles > 0").groupBy("set_key")
    set_counts = by_set.agg(F.min("row").alias("original"), count("*").alias("copies"))
    rows = dimension_join(
        signatures, materialize(set_counts.filter("copies > 1")), ["set_key"], "left"
    )
    rows = rows.selectExpr("*", "coalesce(original, row) AS node")

    groups = _find_linked_groups(
        docs, rows.filter("n_shingles > 0 AND node = row"), minhash
    )
    rows = dimension_join(rows.drop("bands", "signature"), groups, ["node"], "left")
    rows = rows.withColumn("group", coalesce("group", "original"))
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_key", "row")).alias(
        "first"
    )
    canonical_rows = materialize(
        rows.filter("group IS NOT NULL").groupBy("group").agg(first_row)
    )
    rows = rows.withColumn("group", coalesce("group", "row"))
    return dimension_join(rows, canonical_rows, ["group"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "doc_id <=> coalesce(first.doc_id, doc_id) AS kept",
        "coalesce(first.row = row, true) AS survivor",
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id and all columns."""
    by_key = find_near_duplicates(docs, minhash).groupBy("row_key")
    decisions = by_key.agg(
        F.max("survivor").alias("one_stays"), F.min("survivor").alias("all_stay")
    )
    flagged = with_decisions(
        docs, materialize(decisions.filter("NOT all_stay").drop("all_stay"))
    )
    deduplicated = flagged.filter("one_stays").dropDuplicates(["row_key"])
    return (
        flagged.filter("one_stays IS NULL")
        .unionByName(deduplicated)
        .select("document.*")
    )


def _find_linked_groups(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the connected component (``group``) of every ``node`` with at least one link."""

    def with_signatures(candidates: DataFrame) -> DataFrame:
        signatures = nodes.select("node", "row_key", "n_shingles", "signature")
        return materialize(shuffle_join(candidates.distinct(), signatures, ["node"]))

    members = _find_shared_buckets(nodes)
    leader_candidates = members.selectExpr(
        "leader AS crowd", "node", "node AS group", "node = leader AS probes"
    )
    groups = _groups(
        link_candidate_groups(docs, with_signatures(leader_candidates), minhash)
    )

    member_groups = dimension_join(members, groups, ["node"], "left")
    unresolved = _find_unresolved_buckets(
        member_groups.withColumn("group", coalesce("group", "node"))
    )
    remaining_candidates = prune_unlinkable_members(
        docs, with_signatures(unresolved), minhash
    )
    return _groups(
        groups.union(link_candidate_groups(docs, remaining_candidates, minhash))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for each member of a multi-node bucket."""
    entries = nodes.selectExpr("explode(bands) AS bucket", "node")
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    shared_buckets = materialize(buckets.filter("size > 1").drop("size"))
    return materialize(salted_join(entries, shared_buckets, ["bucket"]))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return candidates from multi-group buckets; members outside the largest group are probes."""
    group_sizes = members.groupBy("bucket", "group").count()
    buckets = group_sizes.groupBy("bucket").agg(
        expr("min(struct(-count, group)).group AS crowd"), count("*").alias("groups")
    )
    unresolved = materialize(buckets.filter("groups > 1").drop("groups"))
    candidates = dimension_join(members, unresolved, ["bucket"])
    return candidates.selectExpr("crowd", "node", "group", "group <> crowd AS probes")


def _groups(edges: DataFrame) -> DataFrame:
    """Set each linked node's ``group`` to the smallest node in its connected component."""
    components = connected_components(edges)
    node_groups = components.selectExpr(
        "explode(array(node, smallest)) AS node", "smallest AS group"
    )
    return materialize(node_groups.distinct())
