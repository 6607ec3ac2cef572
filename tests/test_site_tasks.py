"""Test that per-site statistics size partitions cheaply and avoid unnecessary shuffles."""

from pyspark.sql.functions import expr

from roadgauge.operators import sizing
from roadgauge.plans.counts import current_counts
from roadgauge.sources import scratch
from tests.builders import count, make_counts_df


def test_current_counts_partition_sizing_reads_only_site_ids(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4)
    raw_counts_df = scratch.materialize(
        make_counts_df(spark, *(count(site) for site in range(40)))
    )
    failing_col = expr("string(raise_error('made-up read error in ' || count_date))")
    current_counts(raw_counts_df.withColumn("count_date", failing_col)).explain()
    assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out
