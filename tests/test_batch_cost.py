"""Test that incremental I/O scales with batch size, regardless of how much history is stored."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadgauge.plans.observations import observations
from roadgauge.sources.batch_table import BatchTable
from roadgauge.streaming.counts import FactLoad, HourlyTotals
from roadgauge.streaming.counts_with_weather import CountsWithWeather
from roadgauge.streaming.sessions import CountSessions
from tests.builders import car_only_values, count, make_counts_df, make_log_df, report

HISTORY = [date(2005, 1, 1) + timedelta(n) for n in range(3 * 365)]
# One week of data, plus a late-arriving correction for a day two years earlier.
DELIVERY = [*HISTORY[-7:], HISTORY[200]]


@pytest.mark.parametrize(
    "kind", [FactLoad, HourlyTotals, CountsWithWeather, CountSessions]
)
def test_batch_reads_and_writes_only_affected_days(spark, tmp_path, monkeypatch, kind):
    def make_inputs(days, site):
        counts_df = make_counts_df(
            spark,
            *(count(site, "A", str(day), 8, car_only_values(site)) for day in days),
        )
        return counts_df, make_log_df(
            spark, *(report(day=f"{day:%d/%m/%Y}") for day in days)
        )

    static_inputs = (
        [observations(make_inputs(HISTORY, 1)[1])] if kind is FactLoad else []
    )
    job = kind(spark, str(tmp_path), *static_inputs, period="year")
    job.apply(job.prepare(*make_inputs(HISTORY, 1)[: len(job.inputs)]), 0)
    files_before = set(tmp_path.rglob("*.parquet"))
    rows_before = job.result().count()

    original_scan, scans = BatchTable._scan, []
    with monkeypatch.context() as patch:
        patch.setattr(
            BatchTable,
            "_scan",
            lambda *args: scans.append(original_scan(*args)) or scans[-1],
        )
        job.apply(job.prepare(*make_inputs(DELIVERY, 2)[: len(job.inputs)]), 1)

    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 3 * len(
        DELIVERY
    )
    assert max(df.count() for df in scans) <= 7 * len(DELIVERY)
    scanned_partitions = {
        Path(file).parent.name for df in scans for file in df.inputFiles()
    }
    assert scanned_partitions == {"part=2005", "part=2007"}
    assert job.result().count() >= rows_before >= len(HISTORY)


def test_day_filter_is_pushed_down_to_parquet_scan(spark, tmp_path, capsys):
    table = BatchTable.by_day(spark, str(tmp_path), "day DATE", "day", "year")
    table.append(0, spark.range(700).selectExpr("date_from_unix_date(int(id)) AS day"))
    table.read([19700105, 19700301]).explain("formatted")
    assert "PushedFilters: [In(_slot, [19700105,19700301])]" in capsys.readouterr().out
