"""Test that splitting rows into two tables avoids a combined write, which would need a sort."""

import pyarrow.parquet as pq
import pytest

from tests.builders import row_multiset

TABLES = ("good", ["id"]), ("bad", ["name"])


def test_split_writes_each_table_separately(spark, database, tmp_path):
    df = spark.range(9).selectExpr("id", "string(id) AS name")
    good_df, bad_df = database.split(df, "id % 3 > 0", *TABLES)
    assert row_multiset(good_df) == row_multiset(df.filter("id % 3 > 0").select("id"))
    assert row_multiset(bad_df) == {("0",): 1, ("3",): 1, ("6",): 1}
    written_schemas = {
        tuple(pq.read_schema(file).names) for file in tmp_path.rglob("*.parquet")
    }
    assert written_schemas == {("id",), ("name",)}


def test_failed_split_leaves_both_tables_unchanged(spark, database):
    df = spark.range(4).selectExpr("id", "string(id) AS name")
    database.split(df, "id > 0", *TABLES)
    # Simulate a read error.
    failing_df = df.selectExpr(
        "id", "if(id = 0, raise_error('unreadable row'), name) AS name"
    )
    with pytest.raises(Exception, match="unreadable row"):
        database.split(failing_df, "id > 1", *TABLES)
    assert (database.read("good").count(), database.read("bad").count()) == (3, 1)
