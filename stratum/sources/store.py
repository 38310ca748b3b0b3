"""Versioned warehouse state on plain Parquet folders.

Plain Parquet has no transactions, and overwriting a folder that the same plan
reads destroys it. So every table version is written once into a fresh folder,
and a run becomes visible only when it appends its commit record to a small
manifest. Readers take each table's newest committed version; a table never
written falls back to the starting state folder. A run that fails before its
commit leaves the previous state readable, and a rerun simply writes new
folders. The manifest holds a handful of rows per run, so it is read to the
driver; the tables themselves never are.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.session import run_concurrently
from stratum.sources.tables import table_path

MANIFEST_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("part", T.LongType()),
])

# Keys are long texts of hexadecimal digits, which take about half the room with it.
COMPRESSION = "zstd"
# Marker row of a completed run; its path holds the run's load statistics.
RUN_MARKER = "_run"
# Marker row of a feed day that was taken back.
WITHDRAWN_MARKER = "_withdrawn"


class Warehouse:
    """The warehouse tables under `root`, starting from the tables in `base_folder`.

    A table is stored whole or in numbered parts. A commit replaces only the
    parts that it names; the others keep their files.
    """

    def __init__(self, spark: SparkSession, root: str, base_folder: str | None = None, new: bool = False,
                 schemas: dict[str, str] | None = None):
        """`new`: the root was just created for this job, so there is no manifest to read yet.

        schemas: columns of the tables that read as empty while they exist nowhere.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_folder = base_folder
        self.schemas = schemas or {}
        self._entries = [] if new else self._load_manifest()
        self._written: list[str] = []

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _load_manifest(self) -> list[dict]:
        try:
            rows = self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [r.asDict() for r in rows]

    def parts(self, name: str, seq: int | None = None) -> dict[int | None, str] | None:
        """Folder of each part of the table after commit `seq` (default: now); a whole table has the part None.

        None if no commit has written the table.
        """
        found = None
        for e in sorted(self._entries, key=lambda e: e["seq"]):
            if e["table_name"] != name or seq is not None and e["seq"] > seq:
                continue
            if found is None or e["part"] is None or None in found:
                found = {}
            if e["path"] is None:
                found.pop(e["part"], None)
            else:
                found[e["part"]] = e["path"]
        return found

    def current_path(self, name: str) -> str | None:
        """Folder of a table that is stored whole."""
        found = self.parts(name)
        if found is not None:
            return found[None]
        return table_path(self.base_folder, name) if self.base_folder else None

    def read(self, name: str, seq: int | None = None, only: Iterable[int] | None = None) -> DataFrame:
        """The table after commit `seq` (default: now); `only`: just these of its parts."""
        found = self.parts(name, seq)
        if found is None and self.base_folder:
            return self.spark.read.parquet(table_path(self.base_folder, name))
        if found is None and name not in self.schemas:
            raise KeyError(f"table {name} has no committed version")
        return self._read_parts(name, {k: v for k, v in (found or {}).items() if only is None or k in only})

    def read_with(self, name: str, parts: dict[int, str | None]) -> DataFrame:
        """The table as it will be once these parts, written but not committed, are current."""
        return self._read_parts(name, {k: v for k, v in (self.parts(name) or {}).items() if k is not None} | parts)

    def _read_parts(self, name: str, parts: dict[int | None, str | None]) -> DataFrame:
        paths = [path for path in parts.values() if path]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], self.schemas[name])

    def new_run_id(self, feed_date: dt.date | None = None) -> str:
        day = feed_date.strftime("%Y%m%d") if feed_date else "adhoc"
        return f"{day}-{uuid.uuid4().hex[:10]}"

    def write_version(self, name: str, df: DataFrame, run_id: str,
                      partition_by: list[str] | None = None) -> str:
        """Write `df` as a new, not yet committed version of `name`; return its folder."""
        path = f"{self.root}/{name}/{run_id}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.append(path)
        return path

    def write_parts(self, name: str, df: DataFrame, run_id: str, part: str,
                    gathered: DataFrame | None = None) -> dict[int, str]:
        """Write `df` as new, not yet committed parts, one for each value of its column `part`; return their folders.

        gathered: further rows, read from stored parts. They lie together already and are written without a shuffle.
        """
        path = f"{self.root}/{name}/{run_id}"
        rows = df.hint("rebalance", part)
        if gathered is not None:
            rows = gathered.select(*df.columns).unionByName(rows)
        rows.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(part).parquet(path)
        numbers = self.spark.read.schema(df.schema).parquet(path).select(F.col(part).cast("long")).distinct().collect()
        found = {number: f"{path}/{part}={number}" for (number,) in numbers}
        self._written.extend(found.values())
        return found

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def replace(self, tables: dict[str, DataFrame], feed_date: dt.date | None = None,
                partition_by: str | None = None) -> None:
        """Write the tables side by side and make them current together; until then readers see the old ones."""
        run_id = self.new_run_id(feed_date)
        if partition_by:
            tables = {name: df.hint("rebalance", partition_by) for name, df in tables.items()}
        columns = [partition_by] if partition_by else None
        paths = run_concurrently({name: lambda name=name, df=df: self.write_version(name, df, run_id, columns)
                                  for name, df in tables.items()})
        self.commit(run_id, feed_date, paths, completed=False)

    def commit(self, run_id: str, feed_date: dt.date | None, paths: dict[str, str | dict[int, str | None]],
               completed: bool = True, stats_path: str | None = None, also_completed: Iterable[dt.date] = (),
               withdrawn: Iterable[dt.date] = ()) -> None:
        """Make the written versions current in one manifest append.

        paths: a table's new folder, or the new folders of some of its parts (None: the part is gone).
        The run is recorded as completed for feed_date (and the other days in
        `also_completed`, for a run that applied several days at once), and the
        days in `withdrawn` as taken back.
        """
        seq = self.last_seq() + 1
        rows = []
        for name, path in sorted(paths.items()):
            parts = path if isinstance(path, dict) else {None: path}
            rows += [(seq, run_id, feed_date, name, folder, part) for part, folder in parts.items()]
        if completed:
            rows.append((seq, run_id, feed_date, RUN_MARKER, stats_path, None))
            rows.extend((seq, run_id, d, RUN_MARKER, None, None) for d in also_completed)
        rows.extend((seq, run_id, d, WITHDRAWN_MARKER, None, None) for d in withdrawn)
        (self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
             .write.mode("append").parquet(self.manifest_path))
        self._entries.extend(dict(zip(MANIFEST_SCHEMA.names, r)) for r in rows)

    def last_seq(self) -> int:
        return max((e["seq"] for e in self._entries), default=0)

    def remove_replaced(self) -> list[str]:
        """Delete the folders written through this object that no table needs any more; returns them.

        Run statistics stay. Call it only when no reader still uses an earlier state.
        """
        names = {e["table_name"] for e in self._entries}
        needed = {path for name in names for path in (self.parts(name) or {}).values()}
        replaced = [path for path in self._written if path not in needed]
        self.discard(replaced)
        return replaced

    def discard(self, paths: Iterable[str]) -> None:
        """Delete folders that were written through this object and are in no commit, or replaced."""
        for path in set(paths) & set(self._written):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.remove(path)

    def committed_paths(self, name: str) -> list[str]:
        """Every committed version folder of `name`, oldest first."""
        return [e["path"] for e in sorted(self._entries, key=lambda e: e["seq"])
                if e["table_name"] == name and e["path"]]

    def _days(self, marker: str) -> list[dt.date]:
        latest: dict[dt.date, str] = {}
        for e in sorted(self._entries, key=lambda e: e["seq"]):
            if e["table_name"] in (RUN_MARKER, WITHDRAWN_MARKER) and e["feed_date"] is not None:
                latest[e["feed_date"]] = e["table_name"]
        return sorted(day for day, last in latest.items() if last == marker)

    def completed_days(self) -> list[dt.date]:
        return self._days(RUN_MARKER)

    def withdrawn_days(self) -> list[dt.date]:
        return self._days(WITHDRAWN_MARKER)

    def last_state_before(self, day: dt.date) -> tuple[int, dt.date | None]:
        """The latest commit that knows nothing of `day` or later days, and its last feed day.

        Commits that were overtaken, because an earlier day was loaded after them, don't count. The state
        before every commit is number 0, with no feed day.
        """
        spans: dict[int, list[dt.date]] = {}
        for e in self._entries:
            if e["table_name"] in (RUN_MARKER, WITHDRAWN_MARKER) and e["feed_date"] is not None:
                spans.setdefault(e["seq"], []).append(e["feed_date"])
        best, last = (0, None), None
        for seq in sorted(spans):
            last = max(spans[seq]) if last is None else max(last, *spans[seq])
            if last < day and all(min(days) > last for later, days in spans.items() if later > seq):
                best = seq, last
        return best

    def run_stats_paths(self) -> list[str]:
        """Load-statistics folders of completed runs, the latest run of each day only."""
        latest: dict[dt.date, dict] = {}
        for e in self._entries:
            if e["table_name"] == RUN_MARKER and e["path"]:
                if e["feed_date"] not in latest or e["seq"] > latest[e["feed_date"]]["seq"]:
                    latest[e["feed_date"]] = e
        return [latest[d]["path"] for d in sorted(latest)]
