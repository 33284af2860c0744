"""The run store: append-only tables of runs, metrics, verdicts and incidents.

A store is a read-only base folder of Parquet tables (``<table>.parquet``) plus
an optional writable root where jobs append new rows, each append in a folder of
its own (``<root>/<table>/<id>/``). Readers see the union of both.

Consistency without transactions: a job appends metrics, verdicts and
incidents first and the ``validation_runs`` row last; every reader joins facts
to runs, so the facts of a run that crashed before its run row was written
stay invisible. Each validation attempt has ids of its own, so attempts never
mix; exact repeats (a retried append) are removed on read.

Upkeep replaces what has been appended so far by few large files. It writes them
apart and then names them in a new snapshot (``<root>/snapshots/<number>.json``),
together with the folders that they stand for. Readers take the latest complete
snapshot when they first read and keep it, so all their tables belong together;
folders appended since are read beside it. Nothing is deleted: the snapshot says
which folders no reader needs once all that began before it have ended.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.sources.files import create_file, list_dir, path_exists, read_file
from assayer.sources.tables import SCHEMAS, STORE_TABLES, read_table, table_path

ID_KEYS = {
    "validation_runs": "run_id",
    "run_metrics": "metric_id",
    "quality_events": "event_id",
    "incidents": "incident_id",
}



ID_SEPARATOR = "\u001f"


def stable_id(*parts: Column) -> Column:
    """A uuid-shaped id derived from content, identical on every retry."""
    h = F.sha2(F.concat_ws(ID_SEPARATOR, *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12)
    )


class SnapshotConflictError(RuntimeError):
    """Another upkeep of the same store finished first."""


class Contents(NamedTuple):
    """What a store consists of: its base tables or not, a folder of merged tables, and folders appended to each table."""

    base: bool
    merged: str | None
    appended: dict[str, list[str]]


class Store:
    """Read and append the store tables.

    ``base``: folder of ``<table>.parquet`` files (may be None); ``root``: a
    writable folder for appended rows (may be None for read-only use).
    """

    def __init__(self, spark: SparkSession, base: str | None, root: str | None = None):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/") if root else None
        self.registry: DataFrame | None = None
        self._runs_of: dict[tuple[str, ...], DataFrame] = {}
        self._snapshot: dict | None = None

    # -- reading -----------------------------------------------------------------
    def snapshot(self) -> dict:
        """The latest complete snapshot at the time of the first call; it stays the same afterwards."""
        if self._snapshot is None:
            self._snapshot = {"number": 0, "base": True, "merged": None, "replaced": {}}
            folder = f"{self.root}/snapshots"
            numbers = (int(name[:-5]) for name in list_dir(self.spark, folder) if name.endswith(".json")) if self.root else ()
            for number in sorted(numbers, reverse=True):
                try:
                    self._snapshot = json.loads(read_file(self.spark, f"{folder}/{number}.json"))
                    break
                except json.JSONDecodeError:  # still being written, or its writer stopped
                    continue
        return self._snapshot

    def contents(self, finished: bool = False) -> Contents:
        """What the store consists of right now; ``finished`` leaves out folders that are still being written."""
        snapshot = self.snapshot()
        appended = {}
        for table in STORE_TABLES if self.root else ():
            folders = sorted(set(list_dir(self.spark, f"{self.root}/{table}")) - set(snapshot["replaced"].get(table, ())))
            appended[table] = [x for x in folders if not finished or path_exists(self.spark, f"{self.root}/{table}/{x}/_SUCCESS")]
        return Contents(snapshot["base"], snapshot["merged"], appended)

    def raw(self, table: str, contents: Contents | None = None) -> DataFrame:
        """All stored rows of a table, repeats included."""
        base, merged, appended = contents or self.contents()
        parts: list[DataFrame] = []
        if base and self.base and path_exists(self.spark, table_path(self.base, table)):
            parts.append(read_table(self.spark, self.base, table))
        paths = [f"{self.root}/{merged}/{table}"] if merged else []
        paths += [f"{self.root}/{table}/{name}" for name in appended.get(table, ())]
        if paths:
            parts.append(self.spark.read.schema(SCHEMAS[table]).parquet(*paths))
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], SCHEMAS[table])

    def table(self, table: str, *columns: str) -> DataFrame:
        """Stored rows with exact repeats removed.

        Rows equal in their id are full copies, so a distinct (a hash
        aggregation, partial on the map side) removes them. Where only some
        ``columns`` are needed, the id among them, only those are read.
        """
        rows = self.raw(table)
        return (rows.select(*columns) if columns else rows).distinct()

    def runs(self, *columns: str) -> DataFrame:
        return self.table("validation_runs", *columns)

    def _committed(self, table: str, dataset_ids: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
        runs = self.table("validation_runs", "run_id", "dataset_id")
        rows = self.raw(table).select("run_id", *columns) if columns else self.raw(table)
        if not dataset_ids:
            return rows.distinct().join(runs, "run_id", "inner")
        # some datasets: keep their runs' rows first, then remove repeats among those rows only
        if dataset_ids not in self._runs_of:
            self._runs_of[dataset_ids] = runs.where(F.col("dataset_id").isin(*dataset_ids))
        return rows.join(self._runs_of[dataset_ids], "run_id", "inner").distinct()

    def metrics(self, *dataset_ids: str, columns: tuple[str, ...] = ()) -> DataFrame:
        """Committed metrics with their run's dataset_id, of all datasets or of those named.

        Only ``columns`` are read where given; metric_id must be among them.
        """
        return self._committed("run_metrics", dataset_ids, columns)

    def events(self, *dataset_ids: str, columns: tuple[str, ...] = ()) -> DataFrame:
        """Committed verdicts, as :meth:`metrics`; event_id must be among ``columns``."""
        return self._committed("quality_events", dataset_ids, columns)

    def incidents(self, *columns: str) -> DataFrame:
        return self.table("incidents", *columns)

    # -- writing -----------------------------------------------------------------
    def _require_root(self) -> str:
        if not self.root:
            raise RuntimeError("this store has no writable root")
        return self.root

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows in the declared column order.

        Every append writes its own sub-folder of the table, so concurrent
        jobs (one per dataset) never share a committer's temporary folder; a
        failed append leaves only hidden temporary files, which readers skip.
        """
        root = self._require_root()
        if table == "validation_runs":
            self._runs_of.clear()
        cols = [f.name for f in SCHEMAS[table].fields]
        df.select(*[F.col(c).cast(SCHEMAS[table][c].dataType) for c in cols]).write.mode(
            "errorifexists"
        ).parquet(f"{root}/{table}/{uuid.uuid4().hex}")

    def append_run(
        self,
        runs: DataFrame,
        metrics: DataFrame | None = None,
        events: DataFrame | None = None,
        incidents: DataFrame | None = None,
    ) -> None:
        """Append facts first and run rows last (the commit marker)."""
        if metrics is not None:
            self.append("run_metrics", metrics)
        if events is not None:
            self.append("quality_events", events)
        if incidents is not None:
            self.append("incidents", incidents)
        self.append("validation_runs", runs)


    def replace(self, contents: Contents, tables: dict[str, DataFrame], check: Callable[[Contents], None] | None = None) -> None:
        """Put ``tables`` in the place of finished ``contents``; what was appended since then stays.

        The new files are written apart first. ``check`` may refuse them; only then
        does a new snapshot make readers see them, all tables at once. A stop before
        that leaves the store as it was.
        """
        root, snapshot = self._require_root(), self.snapshot()
        merged = f"merged/{uuid.uuid4().hex}"
        for table in STORE_TABLES:
            tables[table].write.parquet(f"{root}/{merged}/{table}")
        if check is not None:
            check(Contents(False, merged, {}))
        replaced = {t: sorted({*snapshot["replaced"].get(t, ()), *contents.appended.get(t, ())}) for t in STORE_TABLES}
        numbers = [int(name[:-5]) for name in list_dir(self.spark, f"{root}/snapshots") if name.endswith(".json")]
        new = {"number": max(numbers, default=0) + 1, "base": False, "merged": merged, "replaced": replaced}
        if Store(self.spark, self.base, root).snapshot()["number"] != snapshot["number"]:
            raise SnapshotConflictError(f"{root} was rewritten by another job meanwhile; its state was kept")
        create_file(self.spark, f"{root}/snapshots/{new['number']}.json", json.dumps(new))
        self._snapshot = new
        self._runs_of.clear()


def read_store(spark: SparkSession, base: str | None, root: str | None = None) -> Store:
    return Store(spark, base, root)


__all__ = ["Store", "read_store", "stable_id", "STORE_TABLES", "ID_KEYS"]
