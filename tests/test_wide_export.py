"""Tests that the wide export shuffles keys instead of names where possible, with the same output."""

import pytest

from roadgauge.loads import exports
from roadgauge.operators import joins, sizing
from roadgauge.plans.star import Star
from roadgauge.schemas import AUTHORITY_CODE, WAREHOUSE_SCHEMAS
from roadgauge.sources.tables import literal_table
from tests.builders import row_multiset

# Synthetic star schema with duplicate keys in the date, weather and authority dimensions.
TABLES = {
    "facts": (
        [("A", 1, 7, 8, 3, 50), ("A", 1, 9, 8, 3, 60)],
        WAREHOUSE_SCHEMAS["facts"],
    ),
    "weathers": ([(1, "Fog"), (1, "Snow")], "id INT, weather STRING"),
    "dates": (
        [(7, 2001, 1, 2), (7, 2005, 3, 4)],
        "id INT, year INT, month INT, day INT",
    ),
    "vehicle_types": ([(3, "cars_and_taxis")], "type_id INT, type_name STRING"),
    "authorities": (
        [("A", "Town", None)] * 2,
        f"{AUTHORITY_CODE} STRING, local_authority_name STRING, region_name STRING",
    ),
}


@pytest.mark.parametrize("limit, names_travel", [(1 << 20, False), (0, True)])
def test_shuffles_names_only_when_required(
    spark, tmp_path, monkeypatch, limit, names_travel
):
    star = Star(
        **{name: literal_table(spark, *table) for name, table in TABLES.items()}
    )
    expected = row_multiset(exports.wide_facts(star))
    shuffle_has_names = []
    original_repartition = sizing.deal_in_order

    def repartition_spy(df, *args):
        shuffle_has_names.append("region_name" in df.columns)
        return original_repartition(df, *args)

    monkeypatch.setattr(sizing, "deal_in_order", repartition_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    assert row_multiset(exports.export_wide_facts(star, str(tmp_path))) == expected
    assert sum(expected.values()) == 8 and shuffle_has_names == [names_travel]
