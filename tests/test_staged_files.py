"""Test that staged text files are compressed and round-trip unchanged."""

import pytest

from roadgauge.sources.extracts import REGIONS, RawFolder
from tests.builders import row_multiset, make_df, make_log_df, region_row, report


@pytest.mark.parametrize("areas", [["North", "", "a/b %20*=é"], list("abcdefghi")])
def test_staged_files_are_compressed_regardless_of_area_count(spark, tmp_path, areas):
    regions_df = make_df(
        spark, "area_regions", [region_row(area=area) for area in areas] * 3
    )
    log_df = make_log_df(spark, report(), report("B"))
    raw_folder = RawFolder(spark, str(tmp_path), multiline=True)
    raw_folder.write(REGIONS, regions_df)
    raw_folder.write_log(log_df)
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".gz"}
    assert row_multiset(raw_folder.read(REGIONS)) == row_multiset(regions_df)
    assert row_multiset(raw_folder.read_log()) == row_multiset(log_df.select("value"))
