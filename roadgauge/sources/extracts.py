"""Read and write the raw folder: per-area CSV extracts with headers, and the text weather log.

An area's extract is ``<kind><Area>.csv``, such as ``mainDataNorth.csv``, or a folder
``<kind>/area=<Area>`` of part files with identical headers. Areas may order their columns
differently and include extra ones. The log is ``weather.txt``, also a file or a folder of part
files. A log with gaps in its line numbers is ``weather.tsv`` instead, with each line prefixed by
its number and a tab. Part files may be compressed, and this module always writes them compressed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadgauge.operators.joins import dimension_join
from roadgauge.operators.numbering import with_global_row_number
from roadgauge.schemas import AUTHORITY_CODE, RAW_AUTHORITY_CODE, VEHICLE_CLASSES
from roadgauge.session import run_concurrently
from roadgauge.sources import files
from roadgauge.sources.tables import Inputs, literal_table


@dataclass(frozen=True)
class Extract:
    """A type of CSV extract, defined by its file name prefix and required columns."""

    kind: str
    columns: tuple[str, ...]


# File names used in the areas' deliveries.
COUNTS = Extract(
    "mainData",
    ("count_point_id", RAW_AUTHORITY_CODE, "count_date", "hour", *VEHICLE_CLASSES),
)
AUTHORITIES = Extract(
    "authorities", (AUTHORITY_CODE, "local_authority_name", "region_ons_code")
)
REGIONS = Extract("regions", ("region_ons_code", "region_name"))
WEATHER_LOG = "weather.txt"
NUMBERED_WEATHER_LOG = "weather.tsv"

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Gzip files are not splittable, so limit the number of records in each.
_PART_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 100_000,
}
# Up to this many areas, one scan per area is cheaper than sorting all rows by area.
_MAX_AREA_SCANS = 8
_NULL_AREA_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class RawFolder:
    """Reads and writes a folder of raw inputs.

    Set ``multiline`` if quoted values may contain line breaks. Spark then reads each file in one
    task, which suits the size-limited part files written here but not a single huge source file.
    """

    spark: SparkSession
    path: str
    multiline: bool = False

    def read(self, extract: Extract) -> DataFrame:
        """Read each area's extract as strings, add an ``area`` column and union by name."""
        paths = self._paths_by_area(extract)
        if not paths:
            schema = ", ".join(f"{name} STRING" for name in (*extract.columns, "area"))
            return literal_table(self.spark, [], schema)
        readers = [
            partial(self._read_area, extract, area, path) for area, path in paths
        ]
        return reduce(DataFrame.unionByName, run_concurrently(self.spark, *readers))

    def read_log(self, numbered: bool = False) -> DataFrame:
        """Read the log lines. Numbering them across files, in name order, requires a sort."""
        if files.exists(self.spark, path := f"{self.path}/{NUMBERED_WEATHER_LOG}"):
            fields_df = self.spark.read.text(path).selectExpr(
                r"split(value, '\t', 2) AS fields"
            )
            return fields_df.selectExpr(
                "bigint(fields[0]) AS line_no", "fields[1] AS value"
            )
        lines_df = self.spark.read.text(f"{self.path}/{WEATHER_LOG}")
        return (
            _number_lines(lines_df).select("line_no", "value") if numbered else lines_df
        )

    def read_count_lines(self) -> DataFrame:
        """Read the CSV count files as lines: ``file_id``, ``line_no``, ``area`` and ``value``.

        Includes all ``*.csv`` files except the authority and region lookups. Files are numbered
        from 1 in name order and their lines from 0. The area is the part of the file name after
        ``mainData``, or the whole name if that prefix is missing.
        """
        lines_df = self.spark.read.text(self.path, pathGlobFilter="*.csv")
        lookup_regex = f"^({AUTHORITIES.kind}|{REGIONS.kind})"
        numbered_df = _number_lines(
            lines_df.filter(~col("_metadata.file_name").rlike(lookup_regex))
        )
        offsets_df = numbered_df.groupBy("file_path").agg(
            F.min("line_no").alias("start")
        )
        files_df = with_global_row_number(offsets_df, ["file_path"], "file_id")
        area_expr = f"regexp_extract(file_path, '/(?:{COUNTS.kind})?([^/]*)[.]csv$', 1)"
        return dimension_join(numbered_df, files_df, ["file_path"]).selectExpr(
            "file_id",
            "line_no - start AS line_no",
            f"url_decode(replace({area_expr}, '+', '%2B')) AS area",
            "value",
        )

    def read_inputs(self, numbered_log: bool = False) -> Inputs:
        """Read all four warehouse inputs."""
        return Inputs(
            *run_concurrently(
                self.spark,
                partial(self.read, COUNTS),
                partial(self.read_log, numbered_log),
                partial(self.read, AUTHORITIES),
                partial(self.read, REGIONS),
            )
        )

    def write(self, extract: Extract, df: DataFrame) -> None:
        """Write one extract per area. Strings round-trip unchanged, but empty ones become null."""
        folder = f"{self.path}/{extract.kind}"
        options = _CSV_OPTIONS | _PART_FILE_OPTIONS
        df = df.selectExpr(*extract.columns, "coalesce(area, '') AS area")

        def write_area(area: str) -> None:
            writer = (
                df.filter(col("area") == area).drop("area").write.options(**options)
            )
            writer.csv(f"{folder}/area={quote(area, safe='') or _NULL_AREA_PARTITION}")

        areas = df.select("area").distinct().take(_MAX_AREA_SCANS + 1)
        if 0 < len(areas) <= _MAX_AREA_SCANS and not files.exists(self.spark, folder):
            run_concurrently(
                self.spark, *(partial(write_area, row.area) for row in areas)
            )
        else:
            df.write.partitionBy("area").options(**options).csv(folder)

    def write_log(self, log_df: DataFrame, numbered: bool = False) -> None:
        """Write the log as text files. ``numbered`` keeps line numbers for a line-order load."""
        line_expr = r"concat(line_no, '\t', value)" if numbered else "value"
        name = NUMBERED_WEATHER_LOG if numbered else WEATHER_LOG
        log_df.selectExpr(line_expr).write.options(**_PART_FILE_OPTIONS).text(
            f"{self.path}/{name}"
        )

    def write_inputs(self, inputs: Inputs, numbered_log: bool = False) -> None:
        """Write all four warehouse inputs."""
        run_concurrently(
            self.spark,
            partial(self.write, COUNTS, inputs.counts),
            partial(self.write_log, inputs.weather_log, numbered_log),
            partial(self.write, AUTHORITIES, inputs.authorities),
            partial(self.write, REGIONS, inputs.regions),
        )

    def _paths_by_area(self, extract: Extract) -> list[tuple[str, str]]:
        names = files.list_child_names(self.spark, self.path)
        paths = [
            (match.group(1), f"{self.path}/{name}")
            for name in names
            if (match := re.fullmatch(rf"{extract.kind}(.*)\.csv", name))
        ]
        if not paths and extract.kind not in names:
            raise FileNotFoundError(f"no {extract.kind} extract in {self.path}")
        for name in files.list_child_names(self.spark, f"{self.path}/{extract.kind}"):
            if name.startswith("area="):
                area = unquote(name.removeprefix("area=")).replace(
                    _NULL_AREA_PARTITION, ""
                )
                paths.append((area, f"{self.path}/{extract.kind}/{name}"))
        return paths

    def _read_area(self, extract: Extract, area: str, path: str) -> DataFrame:
        # Disable enforceSchema so a part file with a different header fails and is not misread.
        reader = self.spark.read.options(**_CSV_OPTIONS, enforceSchema=False)
        df = reader.csv(path, multiLine=self.multiline)
        if (
            RAW_AUTHORITY_CODE in extract.columns
            and RAW_AUTHORITY_CODE not in df.columns
        ):
            df = df.withColumnRenamed(AUTHORITY_CODE, RAW_AUTHORITY_CODE)
        if missing := [name for name in extract.columns if name not in df.columns]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
        return df.selectExpr(*extract.columns).withColumn("area", lit(area))


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` that runs across all text files in name order."""
    with_position_df = lines_df.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
    )
    return with_global_row_number(
        with_position_df, ["file_path", "file_block_start", "position"], "line_no"
    )
