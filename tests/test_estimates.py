"""Test that estimates match the exact results within their stated error bounds."""

import numpy as np
import pytest

from roadgauge.estimates import jobs, sketches
from roadgauge.sources.catalog import Database
from roadgauge.sql import build_query
from tests.comparison import run_sql


@pytest.fixture(scope="module", params=["odd rows", "larger sample"])
def data(request, data_dir, samples):
    """Return a dataset's directory and its valid counts as a pandas DataFrame."""
    input_dir = data_dir if request.param == "odd rows" else str(samples / "sf0.01")
    return input_dir, run_sql(build_query("valid_counts"), input_dir).to_pandas()


def test_approx_distinct_sites_is_within_tolerance(spark, data):
    input_dir, _ = data
    expected_rows = run_sql(
        f"""SELECT authority, year, count(*) AS counts, count(DISTINCT count_point_id) AS sites
        FROM ({build_query("valid_counts")})
        WHERE count_point_id IS NOT NULL
        GROUP BY CUBE (authority, year)""",
        input_dir,
    ).to_pylist()
    estimates = {
        row[:2]: row for row in jobs.approx_distinct_sites(spark, input_dir).collect()
    }
    assert len(estimates) == len(expected_rows)
    for expected in expected_rows:
        row = estimates[expected["authority"], expected["year"]]
        assert row.counts == expected["counts"]
        assert row.sites == pytest.approx(expected["sites"], rel=0.05, abs=1)


def test_merged_sketches_do_not_double_count_sites(spark):
    counts_df = spark.range(300_000).selectExpr(
        "id % 100000 AS count_point_id",
        "'A' AS authority",
        "int(id div 100000) AS year",
    )
    for row in sketches.estimate_distinct_sites(
        sketches.site_sketches(counts_df)
    ).collect():
        assert row.sites == pytest.approx(100_000, rel=0.03)


def test_quantiles_are_observed_values_within_rank_error(spark, data):
    input_dir, counts_pdf = data
    groups = dict(list(counts_pdf.groupby("authority")))
    rows = jobs.approx_flow_quantiles(spark, input_dir).collect()
    assert len(rows) == 7 * len(groups)
    for row in rows:
        values = groups[row.authority][row.type_name].to_numpy()
        assert row.counts == len(values)
        for label, quantile in sketches.QUANTILES.items():
            assert row[label] in values
            assert (values < row[label]).mean() - 0.005 <= quantile
            assert (values <= row[label]).mean() + 0.005 >= quantile


def test_stratified_sample_has_expected_size_and_unbiased_estimate(
    spark, data, tmp_path
):
    input_dir, counts_pdf = data
    strata = (
        counts_pdf.groupby(["year", "authority"])
        .flow.agg(["size", "sum", "var"])
        .fillna(0)
    )
    population = strata["size"]
    strata["sampled"] = np.minimum(population, np.maximum(30, -(-population // 10)))
    strata["variance"] = (
        population * (population - strata.sampled) * strata["var"] / strata.sampled
    )
    yearly_totals = strata.groupby("year").sum()

    rows = jobs.sampled_traffic_estimate(spark, input_dir, str(tmp_path)).collect()
    assert len(rows) == len(yearly_totals)
    for row in rows:
        expected = yearly_totals.loc[row.year]
        assert (row.population, row.sampled) == (expected["size"], expected.sampled)
        assert row.flow_estimate == pytest.approx(
            expected["sum"], abs=4 * expected.variance**0.5 + 1e-6
        )
    total_weight_df = (
        Database(spark, str(tmp_path)).read("count_sample").groupBy().sum("weight")
    )
    assert total_weight_df.first()[0] == pytest.approx(len(counts_pdf))
