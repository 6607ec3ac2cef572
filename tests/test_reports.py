"""Test how reports handle orphaned, colliding and duplicate keys in a stored star schema."""

import pytest

from roadgauge.plans.dimensions import vehicle_type_dimension
from roadgauge.plans.star import Star
from roadgauge.reports import charts, shares, totals
from roadgauge.schemas import WAREHOUSE_SCHEMAS
from roadgauge.sources.tables import literal_table
from tests.builders import row_multiset


def make_star_schema(spark, *facts) -> Star:
    tables = {
        "facts": facts,
        "weathers": [(1, "Rain"), (2, "Sun"), (3, "Ea"), (3, "FB")],
        "dates": [(1, 2009, 1, 1), (2, 2010, 1, 1)],
        "authorities": [
            ("A", "a", "R", "Fen"),
            ("B", "b", "R", "Fen"),
            ("B", "b", "S", None),
        ],
    }
    dfs = {
        name: literal_table(spark, tables[name], WAREHOUSE_SCHEMAS[name])
        for name in tables
    }
    return Star(**dfs, vehicle_types=vehicle_type_dimension(spark))


def fact_row(value, authority="A", weather=1, day=1, vehicle_type=1) -> tuple:
    return authority, weather, day, 8, vehicle_type, value


@pytest.mark.parametrize(
    ("facts", "expected"),
    [
        (
            [fact_row(30), fact_row(10, weather=2), fact_row(10, weather=99)],
            {"Rain": 0.6, "Sun": 0.2},
        ),
        (
            [fact_row(30), fact_row(10, weather=3)],
            {"Rain": 0.75, "Ea": 0.25, "FB": 0.25},
        ),
        ([fact_row(1), fact_row(-1, weather=2)], {"Rain": None, "Sun": None}),
    ],
    ids=["orphaned id", "shared id", "zero total"],
)
def test_weather_shares(spark, facts, expected):
    report_df = shares.weather_share_by_class(make_star_schema(spark, *facts))
    assert dict(report_df["weather", "share"].collect()) == expected


def test_dimension_joins_drop_and_fan_out_facts_consistently_across_reports(spark):
    star = make_star_schema(
        spark,
        fact_row(1),
        fact_row(10, "B", day=2),
        fact_row(100, "unlisted"),
        fact_row(1000, day=99),
    )
    assert sorted(totals.traffic_by_decade_hour(star).collect()) == [
        (2000, 8, 1),
        (2010, 8, 20),
    ]
    assert totals.traffic_by_class(star).collect() == [("pedal_cycles", 1021)]
    pivot_df = charts.pivot_year_region(
        totals.traffic_by_region_year_class(star), ["Fen", "St. Ives"]
    )
    assert pivot_df.columns == ["year", "fen", "st. ives", "other_regions"]
    assert row_multiset(pivot_df) == {(2009, 1, None, None): 1, (2010, 10, None, 10): 1}


def test_reports_can_be_filtered_by_class_and_queried_in_sql(spark):
    star = make_star_schema(spark, fact_row(1), fact_row(2, vehicle_type=5))
    charts.publish_view(totals.traffic_by_class(star.only_classes(["lgvs"])), "vans")
    assert spark.sql("SELECT * FROM vans").collect() == [("lgvs", 2)]
    with pytest.raises(ValueError, match="unknown vehicle classes: trams"):
        star.only_classes(["trams"])
