"""Progress tracking for warehouse loads."""

from __future__ import annotations

from threading import Lock

from roadgauge.schemas import WAREHOUSE_SCHEMAS
from roadgauge.sources.catalog import Database
from roadgauge.sources.files import Journal


class LoadAttemptLog:
    """A durable log of a warehouse's load attempts since its last reset."""

    def __init__(self, warehouse: Database):
        self._journal = Journal(warehouse.spark, f"{warehouse.folder}/_loads")
        self._writing = Lock()

    def note(self, event: str, attempt: int = 0, table: str | None = None) -> None:
        """Record a reset, or that an attempt started, completed a table or failed."""
        with self._writing:
            self._journal.add(event=event, attempt=attempt, table=table)

    def events(self) -> list[dict]:
        """Return the events since the last reset, oldest first."""
        records = self._journal.records()
        resets = [
            index for index, record in enumerate(records) if record["event"] == "reset"
        ]
        return records[max(resets, default=-1) + 1 :]

    def attempts(self) -> int:
        """Return the number of attempts started since the last reset."""
        return sum(record["event"] == "started" for record in self.events())

    def completed(self) -> dict[str, int]:
        """Map each completed table to the attempt that completed it."""
        completed_events = [
            record for record in self.events() if record["event"] == "completed"
        ]
        return {record["table"]: record["attempt"] for record in completed_events}

    def unfinished(self) -> list[str]:
        """The tables that a begun load has not finished."""
        return (
            sorted(WAREHOUSE_SCHEMAS.keys() - self.completed())
            if len(self._journal)
            else []
        )
