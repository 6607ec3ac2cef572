"""Large string sets stored as memory-mapped files of sorted 64-bit digests.

Each file is one uncompressed Arrow batch. Mapping is zero-copy, tasks on the same machine share the
file's pages, and a lookup touches only the few pages visited by a binary search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from roadgauge.llm.batches import hash_words
from roadgauge.llm.shared_files import new_file, open_file

SHARD_BYTES = 128 << 20
# Per-entry overhead excluding the key: the digest, an offset and a few small values.
_ENTRY_BYTES = 32


def write_digest_arrays(
    entries: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES
) -> list[str]:
    """Write rows with a unique binary ``key`` to shards of up to roughly ``shard_bytes`` each."""
    total_bytes = entries.selectExpr(
        f"coalesce(sum(length(key) + {_ENTRY_BYTES}), 0)"
    ).first()[0]
    shards = entries.withColumn(
        "shard", pmod(F.hash("key"), lit(total_bytes // shard_bytes + 1))
    )

    def write_shard(rows: pa.Table) -> pa.Table:
        filename = f"shard-{rows['shard'][0].as_py():05d}.arrow"
        digests = [hash_words(keys.to_pylist()) for keys in rows["key"].chunks]
        table = rows.drop_columns("shard").append_column(
            "digest", pa.chunked_array(digests)
        )
        with new_file(folder, filename) as stream, pa.ipc.new_file(
            stream, table.schema
        ) as writer:
            writer.write_table(table.sort_by("digest").combine_chunks())
        return pa.table({"path": [f"{folder}/{filename}"]})

    shard_paths = shards.groupBy("shard").applyInArrow(write_shard, "path string")
    return sorted(row.path for row in shard_paths.collect())


class DigestArray:
    """The ``entries`` of one shard file, sorted by digest."""

    def __init__(self, entries: pa.RecordBatch):
        self.entries = entries
        self._digests = entries["digest"].to_numpy()

    @classmethod
    def open(cls, path: str) -> DigestArray:
        """Memory-map a file, or read it into memory if its storage is not locally mounted."""
        with open_file(path) as source:
            return cls(pa.ipc.open_file(source).get_batch(0))

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's entry index, or -1. Keys are compared to rule out hash collisions."""
        digests = hash_words(keys)
        key_array = pa.array(keys, self.entries["key"].type)
        positions = np.searchsorted(self._digests, digests, "left")
        ends = np.searchsorted(self._digests, digests, "right")
        indices = np.full(len(keys), -1)
        while len(pending := np.flatnonzero((positions < ends) & (indices < 0))):
            stored_keys = self.entries["key"].take(positions[pending])
            matched = pending[
                pc.equal(stored_keys, key_array.take(pending)).to_numpy(
                    zero_copy_only=False
                )
            ]
            indices[matched] = positions[matched]
            positions[pending] += 1
        return indices
