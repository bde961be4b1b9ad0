"""Tables kept as immutable snapshots plus a commit log, for merges without a
table format.

Every change writes new files into a fresh folder and then appends one small
entry to the commit log; readers only use folders named in the log. A job that
dies before its log entry leaves the previous state visible, and a batch whose id
is already in the log is skipped, so replaying a batch after a restart changes
nothing.

:class:`VersionedTable` replaces the whole table on each commit (right for small
results such as aggregates). :class:`LatestVersionTable` keeps the latest row per
key and merges on read: a batch is written as a delta holding its own latest
rows, readers combine the base with the deltas, and every ``compact_every``
batches the deltas are folded into a new base. A merge therefore costs the size
of the batch, plus an amortised share of a compaction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import latest_per_key
from ledgerflow.sources.tables import literal_rows, rows_so_far

_LOG_SCHEMA = "seq long, batch_id string, kind string"


class _Log:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.dir = os.path.join(root, "_log")

    def entries(self, batch_id: str | None = None) -> list:
        """The entries from the last base on, and that of ``batch_id`` if it has one:
        what a reader or a merge needs, however long the log is."""
        log = rows_so_far(self.spark, self.dir, "json", _LOG_SCHEMA)
        last_base = log.filter("kind = 'base'").agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
        needed = log.filter((F.col("seq") >= last_base) | (F.col("batch_id") == batch_id))
        return sorted(needed.collect(), key=lambda e: e.seq)

    def folder(self, seq: int) -> str:
        return os.path.join(self.root, f"snapshot={seq:08d}")

    def append(self, seq: int, batch_id: str, kind: str) -> None:
        literal_rows(self.spark, [(seq, batch_id, kind)], _LOG_SCHEMA).write.mode("append").json(self.dir)


class VersionedTable:
    """A table replaced as a whole by each commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = _Log(spark, root)

    def read(self, schema=None) -> DataFrame | None:
        entries = self.log.entries()
        if not entries:
            return None if schema is None else literal_rows(self.spark, [], schema)
        return self.spark.read.parquet(self.log.folder(entries[-1].seq))

    def update(self, change, batch_id: str) -> bool:
        """Commit ``change(current)`` as the next snapshot, where ``current`` is the
        table now (None when empty); False if ``batch_id`` was already committed."""
        entries = self.log.entries(batch_id)
        if batch_id in {e.batch_id for e in entries}:
            return False
        current = self.spark.read.parquet(self.log.folder(entries[-1].seq)) if entries else None
        seq = (entries[-1].seq if entries else 0) + 1
        change(current).write.mode("overwrite").parquet(self.log.folder(seq))
        self.log.append(seq, batch_id, "base")
        return True

    def commit(self, df: DataFrame, batch_id: str) -> bool:
        """Write ``df`` as the next snapshot; False if ``batch_id`` was already committed."""
        return self.update(lambda _current: df, batch_id)


class LatestVersionTable:
    """The latest row per key, merged batch by batch (merge on read)."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], version: str,
                 compact_every: int = 8):
        self.spark = spark
        self.keys, self.version = keys, version
        self.compact_every = compact_every
        self.log = _Log(spark, root)

    def _parts(self, entries) -> tuple[list, list]:
        bases = [e for e in entries if e.kind == "base"]
        last_base = bases[-1].seq if bases else 0
        deltas = [e for e in entries if e.kind == "delta" and e.seq > last_base]
        return ([bases[-1]] if bases else []), deltas

    def _combined(self, entries) -> DataFrame | None:
        base, deltas = self._parts(entries)
        frames = [self.spark.read.parquet(self.log.folder(e.seq)) for e in base + deltas]
        if not frames:
            return None
        if len(frames) == 1:
            return frames[0]
        combined = frames[0]
        for f in frames[1:]:
            combined = combined.unionByName(f)
        return latest_per_key(combined, self.keys, self.version)

    def read(self) -> DataFrame | None:
        return self._combined(self.log.entries())

    def merge(self, batch: DataFrame, batch_id: str, one_per_key: bool = False) -> bool:
        """Merge ``batch``: per key, the row with the latest version wins; a record
        older than the one held never replaces it. False if already merged. A batch that
        is known to hold ``one_per_key``, and no null keys, isn't grouped again."""
        entries = self.log.entries(batch_id)
        if batch_id in {e.batch_id for e in entries}:
            return False
        seq = (entries[-1].seq if entries else 0) + 1
        base, deltas = self._parts(entries)
        compact = not base or len(deltas) + 1 >= self.compact_every
        current = self._combined(entries) if compact else None
        if current is not None:
            batch = latest_per_key(current.select(*batch.columns).unionByName(batch), self.keys, self.version)
        elif not one_per_key:
            batch = latest_per_key(batch, self.keys, self.version)
        batch.write.mode("overwrite").parquet(self.log.folder(seq))
        self.log.append(seq, batch_id, "base" if compact else "delta")
        return True
