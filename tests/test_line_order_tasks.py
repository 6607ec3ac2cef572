"""The adjacent-line lookup scales its task count with the number of log lines."""

from roadgauge.operators import sequences, sizing
from roadgauge.plans.matching import with_adjacent_lines
from tests.builders import row_multiset


def test_partitions_scale_with_line_count_and_preserve_adjacency(spark, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_LENGTH", 16)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    valid_lines_df = spark.range(4000).filter("id % 100 <> 7")
    observations_df = valid_lines_df.selectExpr(
        "id AS line_no", "'A' AS authority", "id AS epoch_minute", "'Fog' AS weather"
    )
    adjacent_df = with_adjacent_lines(observations_df).selectExpr(
        "spark_partition_id()", "line_no", "previous_epoch_minute", "next_epoch_minute"
    )
    actual = list(row_multiset(adjacent_df).elements())
    minute_by_line = {line_no: line_no for line_no in range(4000) if line_no % 100 != 7}
    expected = [
        (n, minute_by_line.get(n - 1), minute_by_line.get(n + 1))
        for n in minute_by_line
    ]
    assert sorted(row[1:] for row in actual) == expected
    assert (
        len({row[0] for row in actual}) >= len(minute_by_line) // sizing.ROWS_PER_TASK
    )
