"""A partitioned Parquet table that applies each batch of changes exactly once."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from roadgauge.functions.clock import period_sql
from roadgauge.operators import sizing
from roadgauge.session import run_concurrently
from roadgauge.sources import files
from roadgauge.sources.tables import conform_to_schema, literal_table
from roadgauge.sources.versions import VersionFolderManager

# A partition is compacted once appends have fragmented it across this many folders.
MAX_FOLDERS_PER_PARTITION = 64
# Number of folders copied concurrently, each in a separate Spark job.
_COPY_PARALLELISM = 4

# Filters a table's rows, evaluating each row independently of the others.
RowFilter = Callable[[DataFrame], DataFrame]


class BatchTable:
    """A table with atomic, idempotent dynamic partition overwrite.

    A batch writes the partitions it changes to a new folder, then commits a single journal record
    listing the table's folders and committed batches. Until that record exists, readers see the
    previous snapshot. Once it does, replaying the batch is a no-op.

    ``partition_by`` is a SQL expression for a row's partition number, normally its day. Partitions
    with the same ``folder_by`` value share files, so a backfill does not write thousands of small
    files. Rows in those files are sorted by ``_slot``, which encodes the commit and the partition.
    Reads push a slot filter down to the scan to skip unrequested and overwritten partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: str = "0",
        folder_by: str = "0",
    ):
        self.spark = spark
        self.folder = folder
        self._schema = schema
        self._partition_by = partition_by
        self._folder_by = folder_by
        self._journal = files.Journal(spark, f"{folder}/_batches")
        self._versions = VersionFolderManager(spark, folder)

    @classmethod
    def by_day(
        cls, spark: SparkSession, folder: str, schema: str, date: str, period: str
    ) -> BatchTable:
        """Return a table partitioned by the day of ``date``, with one folder per ``period``."""
        return cls(
            spark, folder, schema, period_sql("day", date), period_sql(period, date)
        )

    def has(self, batch: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(first <= batch <= last for first, last in self._state()["batches"])

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return not self._state()["parts"]

    def next_batch(self) -> int:
        """Return the batch number that follows the highest committed one."""
        return max((last for _, last in self._state()["batches"]), default=0) + 1

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition numbers of the rows in ``df``."""
        partition_rows = (
            df.selectExpr(f"{self._partition_by} AS part").distinct().collect()
        )
        return sorted(row.part for row in partition_rows)

    def sizes_of(self, df: DataFrame, weight: str = "1") -> Counter[int]:
        """Count the rows of ``df`` per table partition, weighting each row by ``weight``."""
        return sizing.group_sizes(df, self._partition_by, weight)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self._scan(self._state()["parts"], partitions)

    def written_by(self, batch: int) -> DataFrame:
        """Read the rows written by a batch, excluding any that have since been rewritten."""
        return self._scan(
            [part for part in self._state()["parts"] if part["batch"] == batch]
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so a small folder gets one file and a large one is split across tasks.

        Writes do this automatically. If the data is smaller at an earlier step, the caller can
        rebalance there instead and write with ``arranged=True``.
        """
        with_part_df = df.withColumn("part", expr(self._folder_by))
        return with_part_df.hint("rebalance", "part").drop("part")

    def deal(
        self,
        df: DataFrame,
        sizes: Mapping[int, int],
        keys: Sequence[str],
        per_task: int,
    ) -> DataFrame:
        """Repartition like ``arrange``, using measured ``sizes`` to target ``per_task`` rows each.

        Tasks, numbered in ``_task``, get consecutive partitions and co-locate equal ``keys``.
        """
        return sizing.deal_in_order(df, self._partition_by, sizes, keys, per_task)

    def append(self, batch: int, df: DataFrame, arranged: bool = False) -> None:
        """Append rows, unless the batch has already been committed."""
        if not self.has(batch):
            self._merge_small_folders()
            self.replace(batch, df, (), arranged)

    def upsert(
        self,
        batch: int,
        updates_df: DataFrame,
        key: Sequence[str],
        partitions: Collection[int] | None = None,
    ) -> None:
        """Upsert rows by ``key``. Matching existing rows must be in the given partitions."""
        update_keys_df = updates_df.selectExpr(
            *(f"{name} AS _new_{name}" for name in key)
        )
        join_condition = expr(" AND ".join(f"{name} <=> _new_{name}" for name in key))
        unchanged_df = self.read(partitions).join(
            update_keys_df, join_condition, "left_anti"
        )
        self.replace(batch, unchanged_df.unionByName(updates_df), partitions)

    def replace(
        self,
        batch: int,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        arranged: bool = False,
        spare: RowFilter | None = None,
    ) -> None:
        """Atomically truncate the given partitions (all by default) and insert ``df``.

        Existing rows that pass the ``spare`` filter are copied over without a shuffle or a sort.
        """
        if not self.has(batch):
            self._commit(batch, df if arranged else self.arrange(df), partitions, spare)

    def expire(self, keep: int = 1) -> list[str]:
        """Delete folders not referenced by the current snapshot or the ``keep`` previous ones.

        Only folders written by this instance are deleted. Returns unused folders from earlier runs.
        """
        states = self._journal.records(newest=keep + 1)
        return self._versions.expire(
            [part["path"] for state in states for part in state["parts"]]
        )

    def _merge_small_folders(self) -> None:
        folder_counts = Counter(
            key for part in self._state()["parts"] for key in part["live"]
        )
        if fragmented := [
            key for key, n in folder_counts.items() if n >= MAX_FOLDERS_PER_PARTITION
        ]:
            self._commit(None, self.arrange(self.read(fragmented)), fragmented)

    def _commit(
        self,
        batch: int | None,
        df: DataFrame,
        to_overwrite: Collection[int] | None,
        spare: RowFilter | None = None,
    ) -> None:
        state = self._state()
        existing_parts = (
            []
            if to_overwrite is None
            else [_exclude_partitions(to_overwrite, part) for part in state["parts"]]
        )
        version = self._versions.new()
        first_slot = len(self._journal) << 32
        self._write(df, version, first_slot)
        if spare:
            self._copy(state["parts"], to_overwrite, spare, version, first_slot)
        new_parts = self._written_parts(batch, version, first_slot)
        self._journal.add(
            partition_by=self._partition_by,
            batches=(
                state["batches"]
                if batch is None
                else _add_batch_to_ranges(batch, state["batches"])
            ),
            parts=[part for part in existing_parts if part["live"]] + new_parts,
        )

    def _state(self) -> dict:
        state = self._journal.last()
        if state and state["partition_by"] != self._partition_by:
            raise ValueError(f"{self.folder} is partitioned by {state['partition_by']}")
        return state or {"batches": [], "parts": []}

    def _scan(
        self, parts: list[dict], partitions: Collection[int] | None = None
    ) -> DataFrame:
        if partitions is not None:
            parts = [
                _exclude_partitions(set(part["live"]).difference(partitions), part)
                for part in parts
            ]
            parts = [part for part in parts if part["live"]]
        if not parts:
            return literal_table(self.spark, [], self._schema)
        paths = [f"{self.folder}/{part['path']}" for part in parts]
        df = self.spark.read.schema(f"{self._schema}, _slot BIGINT").parquet(*paths)
        if not all(part["whole"] for part in parts):
            slots = (
                f"{part['first_slot'] + key}L" for part in parts for key in part["live"]
            )
            df = df.filter(f"_slot IN ({', '.join(slots)})")
        return df.drop("_slot")

    def _with_slot(self, df: DataFrame, first_slot: int) -> DataFrame:
        conformed_df = conform_to_schema(df, StructType.fromDDL(self._schema))
        return conformed_df.selectExpr(
            "*", f"{first_slot}L + ({self._partition_by}) AS _slot"
        )

    def _write(self, df: DataFrame, version: str, first_slot: int) -> None:
        output_df = self._with_slot(df, first_slot).selectExpr(
            "*", f"{self._folder_by} AS part"
        )
        target = f"{self.folder}/{version}"
        output_df.sortWithinPartitions("part", "_slot").write.partitionBy(
            "part"
        ).parquet(target)

    def _copy(
        self,
        parts: list[dict],
        partitions: Collection[int] | None,
        spare: RowFilter,
        version: str,
        first_slot: int,
    ) -> None:
        """Copy retained rows folder by folder, since writing to several would require a sort."""
        parts_by_folder = defaultdict(list)
        for part in parts:
            if partitions is None or set(part["live"]).intersection(partitions):
                parts_by_folder[part["path"].rpartition("/")[2]].append(part)

        def copy_folders(worker: int) -> None:
            for name in sorted(parts_by_folder)[worker::_COPY_PARALLELISM]:
                df = self._with_slot(
                    spare(self._scan(parts_by_folder[name], partitions)), first_slot
                )
                writer = df.write.option("maxRecordsPerFile", sizing.ROWS_PER_TASK)
                writer.parquet(f"{self.folder}/{version}/{name}", mode="append")

        run_concurrently(
            self.spark,
            *(partial(copy_folders, worker) for worker in range(_COPY_PARALLELISM)),
        )

    def _written_parts(
        self, batch: int | None, version: str, first_slot: int
    ) -> list[dict]:
        target = f"{self.folder}/{version}"
        grouped = (
            self.spark.read.schema("_slot BIGINT, part INT")
            .parquet(target)
            .groupBy("part")
        )
        return [
            {
                "path": f"{version}/part={part}",
                "batch": batch,
                "first_slot": first_slot,
                "live": sorted(slot - first_slot for slot in slots),
                "whole": True,
            }
            for part, slots in sorted(grouped.agg(collect_set("_slot")).collect())
        ]


def _exclude_partitions(partitions: Collection[int], part: dict) -> dict:
    """Return a folder's metadata with the given partitions removed from its live partitions."""
    live = sorted(set(part["live"]).difference(partitions))
    return part | {"live": live, "whole": part["whole"] and live == part["live"]}


def _add_batch_to_ranges(batch: int, ranges: list[list[int]]) -> list[list[int]]:
    """Add a batch number to ``ranges``, merging a stream's consecutive batches into one range."""
    if ranges and ranges[-1][1] == batch - 1:
        return [*ranges[:-1], [ranges[-1][0], batch]]
    return [*ranges, [batch, batch]]
