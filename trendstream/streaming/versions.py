"""Parquet tables that change as a whole: readers see one version or the next, never a mixture.

A table is a folder of data folders and numbered version files.  Each version file lists the data folders that
make up the table.  A change writes new data first and then its version file, which appears under
the next number in one step, so a crash before that changes nothing.  Two writers can't both take a
number; the later one repeats its change on the other's version.

Readers that opened an older version go on reading its folders, which stay for a while.

``read_version`` reads a table; Spark's own Parquet reader would mix all versions.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.session import file_system, move_new

VERSIONS = "_versions"
# Column by which the newest row of a key is known.
WRITTEN = "_written"
FILE_BYTES = 256 << 20
# How long data that left the table stays for readers that opened it before.
KEPT_SECONDS = 600

# Data folders and version files that this process wrote: only these are ever removed.
_made: set[str] = set()


@dataclass(frozen=True)
class Version:
    """One state of a table: its data folders and the last batch of each stream that is in it."""

    number: int = 0
    folders: tuple[str, ...] = ()
    batches: tuple[tuple[str, int], ...] = ()

    def has(self, stream: str, batch_id: int) -> bool:
        return dict(self.batches).get(stream, -1) >= batch_id

    def with_batch(self, stream: str, batch_id: int) -> Version:
        return replace(self, batches=tuple(sorted({**dict(self.batches), stream: batch_id}.items())))


class VersionedTable:
    """The table at ``path``; any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._files = file_system(spark, self.path)[0]

    def _at(self, name: str):
        return file_system(self.spark, f"{self.path}/{name}")[1]

    def _numbers(self) -> dict[int, float]:
        """Every version's number and the time it was written, in order."""
        if not self._files.exists(self._at(VERSIONS)):
            return {}
        found = {int(f.getPath().getName()[:-5]): f.getModificationTime() / 1000
                 for f in self._files.listStatus(self._at(VERSIONS))
                 if f.getPath().getName().endswith(".json")}
        return dict(sorted(found.items()))

    def _load(self, number: int) -> Version:
        stream = self._files.open(self._at(f"{VERSIONS}/{number:020d}.json"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        state = json.loads(text)
        return Version(number, tuple(state["folders"]), tuple(map(tuple, state["batches"])))

    def version(self) -> Version:
        """The newest version; number 0 when nothing was written yet."""
        numbers = self._numbers()
        return self._load(max(numbers)) if numbers else Version()

    def read(self, version: Version | None = None) -> DataFrame | None:
        """The rows of a version, the newest by default; None when it has no data."""
        version = version or self.version()
        if not version.folders:
            return None
        return self.spark.read.parquet(*[f"{self.path}/{f}" for f in version.folders])

    def _publish(self, version: Version) -> bool:
        """Make ``version`` the newest; False when its number was taken meanwhile."""
        name = f"{VERSIONS}/{version.number:020d}.json"
        draft = f"{VERSIONS}/{uuid.uuid4().hex}.draft"
        out = self._files.create(self._at(draft), False)
        out.write(bytearray(json.dumps({"folders": version.folders, "batches": version.batches}),
                            "utf-8"))
        out.close()
        if not move_new(self.spark, f"{self.path}/{draft}", f"{self.path}/{name}"):
            self._files.delete(self._at(draft), False)
            return False
        _made.add(f"{self.path}/{name}")
        return True

    def change(self, edit: Callable[[Version], Version]) -> Version:
        """Publish ``edit`` of the newest version, again if another writer was faster.

        An edit that returns its argument changes nothing.
        """
        while True:
            old = self.version()
            new = edit(old)
            if new is old:
                return old
            new = replace(new, number=old.number + 1)
            if self._publish(new):
                return new

    def _write(self, rows: DataFrame, kind: str) -> str:
        folder = f"{kind}-{uuid.uuid4().hex}"
        _made.add(f"{self.path}/{folder}")
        rows.write.parquet(f"{self.path}/{folder}")
        return folder

    def add(self, rows: DataFrame, stream: str, batch_id: int, instead: bool = False) -> Version:
        """Add a stream's batch to the table, or put it in the table's place with ``instead``.

        A batch that the table has already, as after a retry, changes nothing.
        """
        old = self.version()
        if old.has(stream, batch_id):
            return old
        # Numbers only rise, so the newest row of a key is the one with the highest.
        folder = self._write(rows.withColumn(WRITTEN, F.lit(old.number + 1).cast("long")), "batch")
        return self.change(lambda v: v if v.has(stream, batch_id) else replace(
            v.with_batch(stream, batch_id), folders=((() if instead else v.folders) + (folder,))))

    def rewrite(self, rows_of: Callable[[DataFrame], DataFrame], recent: bool = False) -> Version:
        """Replace all data, or only that added since the last time (``recent``), by ``rows_of`` it,
        in few files.

        Batches added meanwhile stay as they are.  If the table was replaced meanwhile, nothing changes.
        """
        old = self.version()
        if recent:
            old = replace(old, folders=tuple(f for f in old.folders if not f.startswith("merged-")))
        if not old.folders:
            return old
        size = sum(self._files.getContentSummary(self._at(f)).getLength() for f in old.folders)
        merged = self._write(rows_of(self.read(old)).repartition(math.ceil((size + 1) / FILE_BYTES)),
                             "merged")

        def swap(version: Version) -> Version:
            if not set(old.folders) <= set(version.folders):
                return version
            return replace(version, folders=(merged, *[f for f in version.folders
                                                       if f not in old.folders]))

        return self.change(swap)

    def remove_unused(self, kept_seconds: float = KEPT_SECONDS) -> list[str]:
        """Delete data that no version of the last ``kept_seconds`` has, and the files of older versions.

        Only what this process wrote is deleted; the names of other unused folders are returned.
        """
        numbers = self._numbers()
        if not numbers:
            return []
        ends = dict(zip(numbers, [*list(numbers.values())[1:], math.inf], strict=True))
        limit = time.time() - kept_seconds
        used = {f for n, end in ends.items() if end > limit for f in self._load(n).folders}
        old = [f"{VERSIONS}/{n:020d}.json" for n, end in ends.items() if end <= limit]
        # A folder without a version may still be being written, by this process or another.
        once = {f for n, end in ends.items() if end <= limit for f in self._load(n).folders}
        left = []
        for name in [*sorted(once - used), *old]:
            if f"{self.path}/{name}" in _made:
                self._files.delete(self._at(name), True)
                _made.discard(f"{self.path}/{name}")
            elif name not in old:
                left.append(name)
        return left


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the one written last."""
    order = Window.partitionBy(*keys).orderBy(F.col(WRITTEN).desc())
    return rows.withColumn("_newest", F.row_number().over(order)).filter("_newest = 1").drop("_newest")


@dataclass(frozen=True)
class Upkeep:
    """How a table of windows is kept small: rows whose window ended ``retention_seconds`` or more
    before the latest one go (None: all stay), and files are merged every ``every`` batches."""

    end: str
    retention_seconds: int | None = 3600
    every: int = 60
    keys: tuple[str, ...] = ()

    def apply(self, table: VersionedTable, kept_seconds: float = KEPT_SECONDS,
              batch_id: int | None = None) -> Version:
        """Merge the table's files and drop expired windows; a table that needs neither stays as it is."""
        version = table.version()
        rows = table.read(version)
        if rows is None:
            return version
        expired = F.lit(False)
        if self.retention_seconds is not None:
            latest = rows.agg(F.unix_micros(F.max(self.end))).first()[0]
            if latest is not None:
                limit = F.timestamp_micros(F.lit(latest - self.retention_seconds * 1_000_000))
                expired = F.coalesce(F.col(self.end) <= limit, F.lit(False))
        merged = len(version.folders) == 1 and version.folders[0].startswith("merged-")
        if not merged or not rows.filter(expired).isEmpty():
            version = table.rewrite(lambda all_rows: (
                newest_rows(all_rows, self.keys) if self.keys else all_rows).filter(~expired))
        table.remove_unused(kept_seconds)
        return version
