"""Test that packing INT columns for a shuffle is lossless."""

import pytest

from roadgauge.functions.packing import pack_ints, unpack_ints
from tests.builders import row_multiset


@pytest.mark.parametrize("names", ["a", "abcdefgh"])
def test_pack_unpack_round_trip(spark, names):
    df = spark.range(500).selectExpr(
        "id", *(f"hash(id, '{name}') AS {name}" for name in names)
    )
    unpacked_df = unpack_ints(pack_ints(df, list(names)), list(names))
    assert unpacked_df.dtypes == df.dtypes
    assert row_multiset(unpacked_df) == row_multiset(df)


def test_pack_ints_rejects_more_than_eight_columns(spark):
    with pytest.raises(ValueError, match="at most 8"):
        pack_ints(spark.range(1), list("abcdefghi"))
