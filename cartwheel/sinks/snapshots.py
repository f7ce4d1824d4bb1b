"""Versioned table sets with all-or-nothing publication.

A snapshot store is a folder: every load writes a complete new version
under ``versions/<id>/<table>`` and only then publishes it by creating an
empty marker file ``published/<time>-<id>``.  Readers take the latest
marker, so they never see a half-written load, a failed or stopped load
leaves the previous version current, and no job ever overwrites or deletes
what it is reading: markers and table attempts are only ever added.  The
markers go through the Hadoop file-system API, so the same code works on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(conf)

    # markers ---------------------------------------------------------------------------
    def _mark(self, kind: str, version: str) -> None:
        """Add the empty marker ``<kind>/<microseconds>-<version>``; creating it is atomic."""
        name = f"{time.time_ns() // 1000:020d}-{version}"
        self._fs.create(self._path(f"{self.root}/{kind}/{name}"), False).close()

    def _marks(self, kind: str) -> list[tuple[str, str]]:
        """(stamp, version) of every marker of a kind, newest first."""
        folder = self._path(f"{self.root}/{kind}")
        if not self._fs.exists(folder):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(folder) if st.isFile()]
        return [tuple(n.split("-", 1)) for n in sorted(names, reverse=True) if not n.startswith(".")]

    def _latest(self, kind: str) -> tuple[str, str] | None:
        return next(iter(self._marks(kind)), None)

    def current(self) -> str | None:
        """Id of the published version, or None for an empty store."""
        latest = self._latest("published")
        return latest[1] if latest else None

    def versions(self) -> list[str]:
        """Ids of all published versions, newest first."""
        return [version for _, version in self._marks("published")]

    def publish(self, version: str) -> None:
        """Make ``version`` current."""
        self._mark("published", version)

    def mark_pending(self, version: str) -> None:
        """Record that ``version`` is being written, so a stopped run can resume it."""
        self._mark("pending", version)

    def pending(self) -> str | None:
        """The version a stopped run left unpublished, or None."""
        started, published = self._latest("pending"), self._latest("published")
        if started is None or (published is not None and published[0] >= started[0]):
            return None
        return started[1]

    # tables ------------------------------------------------------------------------------
    def new_version(self) -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def table_dir(self, version: str, name: str) -> str:
        return f"{self.root}/versions/{version}/{name}"

    def write(self, version: str, name: str, df: DataFrame) -> str:
        """Write one table of a version as a new attempt folder; returns its path.

        A stopped write leaves an attempt without Spark's ``_SUCCESS`` marker,
        which readers ignore, so a rerun simply writes another attempt and
        nothing is ever overwritten or deleted.  Zstandard halves the hex
        digits of document ids, which faster codecs leave as long as they are.
        """
        path = f"{self.table_dir(version, name)}/attempt-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return path

    def table_path(self, version: str | None, name: str) -> str | None:
        """The completed attempt of a table in a version (the earliest-named one), or None."""
        if version is None:
            return None
        folder = self._path(self.table_dir(version, name))
        if not self._fs.exists(folder):
            return None
        done = sorted(str(st.getPath().toString()) for st in self._fs.listStatus(folder)
                      if st.isDirectory() and self._fs.exists(self._path(st.getPath(), "_SUCCESS")))
        return done[0] if done else None

    def read(self, name: str, version: str | None = None) -> DataFrame | None:
        """A table of one version, or as last published: a load may bring only some of the tables."""
        versions = [version] if version else self.versions()
        path = next(filter(None, (self.table_path(v, name) for v in versions)), None)
        return None if path is None else self.spark.read.parquet(path)

    def read_all(self, name: str) -> DataFrame | None:
        """What all published versions hold of a table to which each version only adds rows."""
        paths = [p for p in (self.table_path(v, name) for v in self.versions()) if p]
        return self.spark.read.parquet(*paths) if paths else None

    def has_table(self, version: str | None, name: str) -> bool:
        return self.table_path(version, name) is not None

    def write_all(self, version: str, tables: dict[str, DataFrame],
                  waves: list[list[str]] | None = None, parallel: int = 8) -> None:
        """Write many tables of one version, each wave after the previous one.

        Tables of one wave are written by concurrent Spark jobs, so small
        tables do not leave the cluster idle between them; waves keep
        parents written before children.
        """
        waves = waves or [list(tables)]
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for wave in waves:
                for future in [pool.submit(self.write, version, name, tables[name]) for name in wave]:
                    future.result()


def load_waves(names: list[str], edges: list[tuple[str, str, str, str]]) -> list[list[str]]:
    """Group tables into waves so that every parent lands in an earlier wave than its children."""
    parents = {n: {p for c, _, p, _ in edges if c == n and p != n and p in names} for n in names}
    waves, placed = [], set()
    while len(placed) < len(names):
        wave = [n for n in names if n not in placed and parents[n] <= placed]
        if not wave:
            raise ValueError(f"reference cycle among {sorted(set(names) - placed)}")
        waves.append(wave)
        placed.update(wave)
    return waves
