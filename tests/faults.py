"""A made-up crash at the worst moment: a batch's files are written, but not yet committed."""

from contextlib import contextmanager
from unittest import mock

from roadgauge.sources.batch_table import BatchTable


class SimulatedCrash(RuntimeError):
    pass


@contextmanager
def crash_before_commit(table: str):
    """Make every batch write to ``table`` raise ``SimulatedCrash`` while the context is active."""
    original_write = BatchTable._write

    def write_then_crash(self, *args):
        result = original_write(self, *args)
        if self.folder.endswith(f"/{table}"):
            raise SimulatedCrash("made-up crash")
        return result

    with mock.patch.object(BatchTable, "_write", write_then_crash):
        yield
