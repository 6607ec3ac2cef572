"""Deduplicating a batch against stored facts scales the task count with the number of facts."""

from roadgauge.operators import sizing
from roadgauge.plans.facts import explode_value_sets
from roadgauge.plans.value_sets import collect_value_sets, remove_known_values
from roadgauge.schemas import VEHICLE_CLASSES
from roadgauge.sources import scratch
from tests.builders import row_multiset


def test_replayed_batch_is_deduplicated_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    value_exprs = [f"int(id) AS {name}" for name in VEHICLE_CLASSES]
    counts_df = spark.range(400).selectExpr(
        "int(id div 2) AS epoch_hour", "'A' AS authority", *value_exprs
    )
    value_sets_df = scratch.materialize(collect_value_sets(counts_df))
    existing_df = scratch.materialize(
        explode_value_sets(value_sets_df).filter("count <> 5")
    )
    remaining_df = remove_known_values(value_sets_df, existing_df)
    assert row_multiset(explode_value_sets(remaining_df).select("count")) == {
        (5,): len(VEHICLE_CLASSES)
    }
    partition_ids = {
        row.task
        for row in remaining_df.selectExpr("*", "spark_partition_id() task").collect()
    }
    assert len(partition_ids) >= existing_df.count() / 200
