"""Test that a load fails fast, before its expensive stage runs."""

import pytest

from roadgauge.loads.dimensions import load_weathers
from roadgauge.loads.facts import load_facts
from roadgauge.schemas import RAW_AUTHORITY_CODE
from tests.builders import count, make_counts_df, make_log_df, report


def test_unreadable_count_aborts_load_before_writing_facts(spark, database, tmp_path):
    # Simulate a read error.
    failing_expr = (
        f"string(raise_error('unreadable row ' || id)) AS {RAW_AUTHORITY_CODE}"
    )
    failing_df = spark.range(1, numPartitions=1).selectExpr(failing_expr)
    raw_counts_df = make_counts_df(spark, count()).unionByName(
        failing_df, allowMissingColumns=True
    )
    log_df = make_log_df(spark, report())
    load_weathers(database, log_df)
    with pytest.raises(Exception, match="unreadable row"):
        load_facts(database, raw_counts_df, log_df)
    assert not list(tmp_path.glob("database/facts/*/*.orc"))
