"""Test that annual average partitions stay bounded in size as the number of sites grows."""

from collections import Counter

import pytest

from roadgauge.operators import sizing
from roadgauge.sources.tables import literal_table
from roadgauge.traffic.days import annual_average_flows
from tests.builders import row_multiset


@pytest.mark.parametrize("sites", [1000, 4000])
def test_partition_count_scales_with_input_size(spark, monkeypatch, sites):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    daily_df = spark.range(sites).selectExpr(
        "id AS count_point_id",
        "DATE '2006-10-31' AS count_day",
        "true AS measured",
        "id * 2D AS daily_flow",
    )
    factors_df = literal_table(
        spark, [(10, 2, 2.0)], "month INT, weekday INT, factor DOUBLE"
    )
    averages_df = annual_average_flows(daily_df, factors_df).selectExpr(
        "spark_partition_id()", "*"
    )
    rows = list(row_multiset(averages_df).elements())
    assert sorted(row[1:] for row in rows) == [
        (site, 2006, 1, 1, site) for site in range(sites)
    ]
    assert max(Counter(row[0] for row in rows).values()) <= 1.5 * sizing.ROWS_PER_TASK
