"""Catalog tables that never expose partial writes to readers.

An overwrite writes to a new folder, and the table location is switched only once the write is
complete. A failed load therefore leaves the old rows in place, and running queries can still read
their files. All tables are external, and old versions are retained until ``expire`` is called.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadgauge.session import run_concurrently
from roadgauge.sources import files, scratch
from roadgauge.sources.tables import conform_to_schema
from roadgauge.sources.versions import VersionFolderManager

FILE_FORMATS = ("orc", "parquet")


class _TableDefinition(NamedTuple):
    """Catalog metadata for a table. The path is relative to the database folder."""

    schema: str
    file_format: str
    path: str
    partition_by: str | None = None


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)


class Database:
    """A catalog database whose tables are stored under one folder.

    Each table's definition is also stored next to its files, so a session without a persistent
    metastore can recover the tables by opening the same folder. The folder defaults to scratch
    space, and the name defaults to a unique generated one.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self.name = _validate_identifier(name or files.unique_name("roadgauge"))
        self.folder = scratch.resolve_output_folder(spark, folder)
        self._versions = VersionFolderManager(spark, self.folder)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_literal(self.folder)}"
        )
        for table in files.list_child_names(spark, self.folder):
            version = self._definition(table)
            if version and not self._points_at(table, version):
                self._register(table, version)

    def qualified(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.name}.{_validate_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def reset(self) -> None:
        """Drop all of this database's tables and views from the catalog."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        tables = [row.tableName for row in table_rows if not row.isTemporary]
        self._drop(*tables)
        for table in tables:
            self._journal(table).add()

    def create(self, table: str, schema: str, file_format: str) -> None:
        """Create an empty table if it does not exist."""
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        if not self._definition(table):
            self._publish(
                table, _TableDefinition(schema, file_format, self._new_version(table))
            )

    def truncate(self, table: str) -> None:
        """Truncate a table if it exists."""
        if version := self._definition(table):
            self._publish(table, version._replace(path=self._new_version(table)))

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        concurrent_steps: Sequence[Callable[[], object]] = (),
    ) -> DataFrame:
        """Overwrite an existing table, preserving its schema and format, and read it back.

        ``concurrent_steps`` run during the write. If any of them fails, the table is unchanged.
        """
        conformed_df = conform_to_schema(df, self.read(table).schema)
        version = self._definition(table)._replace(path=self._new_version(table))
        run_concurrently(
            self.spark, *concurrent_steps, partial(self._write, conformed_df, version)
        )
        self._publish(table, version)
        return self.read(table)

    def store(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite a Parquet table with the schema of ``df``, and read it back."""
        version = _TableDefinition(
            _schema_ddl(df), "parquet", self._new_version(table), partition_by
        )
        self._write(df, version)
        self._publish(table, version)
        return self.read(table).selectExpr(*df.columns)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, matching columns by name, and return the full table."""
        self.create(table, _schema_ddl(df), "parquet")
        conform_to_schema(df, self.read(table).schema).write.insertInto(
            self.qualified(table)
        )
        return self.read(table)

    def split(
        self,
        df: DataFrame,
        condition: str,
        accepted: tuple[str, Sequence[str]],
        rejected: tuple[str, Sequence[str]],
    ) -> tuple[DataFrame, DataFrame]:
        """Route rows by ``condition`` to one of two tables, each given as ``(name, columns)``.

        ``df`` is computed once and staged in scratch space, because a task writing to both tables
        would first have to sort its entire input split.
        """
        tables = dict([accepted, rejected])
        column_exprs = []
        for name in dict.fromkeys([*accepted[1], *rejected[1]]):
            targets = ", ".join(
                _quote_literal(table) for table in tables if name in tables[table]
            )
            column_exprs.append(f"if(target IN ({targets}), {name}, NULL) AS {name}")
        target_expr = (
            f"if({condition}, {', '.join(map(_quote_literal, tables))}) AS target"
        )
        path = self._new_version(accepted[0])
        routed_df = df.selectExpr("*", target_expr).selectExpr("target", *column_exprs)
        versions, writes = {}, []
        with scratch.short_lived_steps(self.spark):
            staged_df = scratch.materialize(routed_df)
            for table, columns in tables.items():
                table_df = staged_df.filter(
                    f"target = {_quote_literal(table)}"
                ).selectExpr(*columns)
                versions[table] = _TableDefinition(
                    _schema_ddl(table_df), "parquet", f"{path}/target={table}"
                )
                writes.append(partial(self._write, table_df, versions[table]))
            run_concurrently(self.spark, *writes)
        for table, version in versions.items():
            self._publish(table, version)
        return self.read(accepted[0]), self.read(rejected[0])

    def expire(self, keep: int = 1) -> list[str]:
        """Delete folders not referenced by any table's current or ``keep`` previous versions.

        Only folders written by this instance are deleted. Returns unused folders from earlier runs.
        """
        tables = files.list_child_names(self.spark, self.folder)
        records = [
            r for table in tables for r in self._journal(table).records(newest=keep + 1)
        ]
        return self._versions.expire(
            [record["path"] for record in records if record], tables
        )

    def _new_version(self, table: str) -> str:
        return self._versions.new(_validate_identifier(table))

    def _journal(self, table: str) -> files.Journal:
        return files.Journal(self.spark, f"{self.folder}/{table}/_definitions")

    def _definition(self, table: str) -> _TableDefinition | None:
        record = self._journal(table).last()
        return _TableDefinition(**record) if record else None

    def _write(self, df: DataFrame, version: _TableDefinition) -> None:
        folder = f"{self.folder}/{version.path}"
        df.write.save(folder, version.file_format, partitionBy=version.partition_by)

    def _publish(self, table: str, version: _TableDefinition) -> None:
        previous = self._definition(table)
        files.make_folder(self.spark, f"{self.folder}/{version.path}")
        # Partitions have their own locations, which changing the table location would not update.
        only_path_changed = previous and previous._replace(path=version.path) == version
        if only_path_changed and not version.partition_by and self.exists(table):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} SET {self._location(version)}"
            )
        else:
            self._register(table, version)
        self._journal(table).add(**version._asdict())

    def _register(self, table: str, version: _TableDefinition) -> None:
        if self.exists(table):
            self._drop(table)
        partitioning = (
            f"PARTITIONED BY ({version.partition_by})" if version.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({version.schema}) USING {version.file_format} "
            f"{partitioning} {self._location(version)}"
        )
        if version.partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _location(self, version: _TableDefinition) -> str:
        return f"LOCATION {_quote_literal(f'{self.folder}/{version.path}')}"

    def _points_at(self, table: str, version: _TableDefinition) -> bool:
        if not self.exists(table):
            return False
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.qualified(table)}").collect()
        return any(
            key == "Location" and value.endswith(version.path)
            for key, value, _ in details
        )

    def _drop(self, *tables: str) -> None:
        """Drop catalog entries. Rejects managed tables, as dropping them deletes their files."""
        catalog = self.spark.catalog
        table_types = {
            table: catalog.getTable(self.qualified(table)).tableType for table in tables
        }
        if managed := [table for table in tables if table_types[table] == "MANAGED"]:
            raise ValueError(f"{self.name} holds managed tables: {', '.join(managed)}")
        for table, table_type in table_types.items():
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(table)}"
            )
