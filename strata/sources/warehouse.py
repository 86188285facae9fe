"""The layered warehouse: versioned tables published atomically, and append-only logs.

Plain Parquet has no transactions, so a model is never overwritten in place. Each
publish writes a new version folder ``<root>/<layer>/<table>/v=<version>``; only once
every table of a refresh has committed is one set of rows appended to the manifest
``<root>/_manifest``. Readers resolve a table through the manifest's newest row, so
they see the previous versions or the new ones, never a partial write. Catalog tables
can be pointed at the current version and carry table tags as table properties. Their
database is named by the layer and the root folder, so that warehouses keep apart.

Logs (profiles, anomalies, run summaries, metric results) are partitioned by run, and
a run rewrites only its own partition: retrying a run replaces its rows, a new run
adds rows, earlier runs stay.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
#: Layer and table that hold the wanted table tags, and what their properties' names begin with.
TAGS = ("governance", "table_tags")
TAG_PREFIX = "tag."
RUN_COLUMN = "_run"


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", name)


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class Warehouse:
    """Bronze, Silver and Gold tables and run logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str, register: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register

    # Published tables ---------------------------------------------------------------

    def version_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}/{name}/v={_safe(version)}"

    def write_version(self, df: DataFrame, layer: str, name: str, version: str) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; return (path, rows written).

        The row count is observed while writing (an aggregate over the committed
        result tasks), so the data is not read twice.
        """
        path = self.version_path(layer, name, version)
        obs = Observation(f"rows-{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path, int(obs.get["rows"])

    def commit(self, entries: list[tuple[str, str, str, str, int]]) -> None:
        """Make written versions current: one manifest append for all of them.

        ``entries`` are (layer, table_name, version, path, rows). Readers switch to
        all of them together, so a layer refresh becomes visible as a whole.
        """
        stamp = datetime.now()
        rows = [(layer, name, version, path, n, stamp) for layer, name, version, path, n in entries]
        (
            self.spark.createDataFrame(
                rows,
                "layer string, table_name string, version string, path string, row_count bigint, "
                "published_at timestamp_ntz",
            )
            .coalesce(1)
            .write.mode("append")
            .parquet(f"{self.root}/{MANIFEST}")
        )
        if entries[0][0] == TAGS[0]:
            return
        wanted = self.table_tags()
        for layer, name, _, path, _ in entries:
            # A table that the catalog knows keeps its other properties and shows the new version.
            tags = wanted.get((layer, name), {})
            if self.register or tags or self.spark.catalog.tableExists(self.catalog_name(layer, name)):
                self._point_catalog(layer, name, path)
                self._reconcile_tags(layer, name, tags)

    def publish_all(
        self, frames: dict[str, DataFrame], layer: str, version: str, parallel: int = 4
    ) -> list[tuple[str, int]]:
        """Write every table of a layer, then publish them together; return (name, rows).

        Up to ``parallel`` tables are written as concurrent Spark jobs, so small
        tables do not leave the cluster idle while a large one finishes.
        """
        names = list(frames)
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(names)))) as pool:
            results = list(pool.map(lambda n: self.write_version(frames[n], layer, n, version), names))
        self.commit([(layer, n, version, path, rows) for n, (path, rows) in zip(names, results)])
        return [(n, rows) for n, (_, rows) in zip(names, results)]

    def publish(self, df: DataFrame, layer: str, name: str, version: str) -> int:
        """Write ``df`` as a new version of ``layer.name`` and make it current; return its rows."""
        return dict(self.publish_all({name: df}, layer, version))[name]

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{MANIFEST}")
        except AnalysisException:
            return None

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest published version, or None."""
        m = self._manifest()
        if m is None:
            return None
        row = (
            m.where((F.col("layer") == layer) & (F.col("table_name") == name))
            .agg(F.max(F.struct("published_at", "version", "path")).alias("m"))
            .first()
        )
        return None if row is None or row["m"] is None else row["m"]["path"]

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The current version of ``layer.name``, or None if it was never published."""
        path = self.current_path(layer, name)
        return None if path is None else self.spark.read.parquet(path)

    def current_paths(self, layer: str) -> dict[str, str]:
        """Folders of the newest versions of every published table of a layer (one query)."""
        m = self._manifest()
        if m is None:
            return {}
        rows = (
            m.where(F.col("layer") == layer)
            .groupBy("table_name")
            .agg(F.max(F.struct("published_at", "version", "path")).alias("m"))
            .collect()
        )
        return {r["table_name"]: r["m"]["path"] for r in rows}

    def read_layer(self, layer: str, names: list[str]) -> dict[str, DataFrame]:
        """Current versions of several tables of one layer (missing ones left out)."""
        paths = self.current_paths(layer)
        return {n: self.spark.read.parquet(paths[n]) for n in names if n in paths}

    # Catalog ------------------------------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{_safe(layer)}_{hashlib.sha1(self.root.encode()).hexdigest()[:8]}"

    def catalog_name(self, layer: str, name: str) -> str:
        """The catalog's name for a table of this warehouse."""
        return f"`{self.database(layer)}`.`{name}`"

    def _point_catalog(self, layer: str, name: str, path: str) -> None:
        table = self.catalog_name(layer, name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quoted(path)}")
            self.spark.sql(f"REFRESH TABLE {table}")
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {_quoted(path)}")

    def table_properties(self, layer: str, name: str) -> dict[str, str]:
        table = self.catalog_name(layer, name)
        if not self.spark.catalog.tableExists(table):
            return {}
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}

    def table_tags(self) -> dict[tuple[str, str], dict[str, str]]:
        """The wanted tags of each (layer, table), as last given to ``tag_tables``."""
        stored = self.read(*TAGS)
        wanted: dict[tuple[str, str], dict[str, str]] = {}
        for r in stored.collect() if stored is not None else []:
            wanted.setdefault((r["layer"], r["table_name"]), {})[r["tag_name"]] = r["tag_value"]
        return wanted

    def _reconcile_tags(self, layer: str, name: str, wanted: dict[str, str]) -> None:
        """Make the table's tag properties equal ``wanted``; equal ones and other properties stay."""
        table = self.catalog_name(layer, name)
        new = {TAG_PREFIX + k: v for k, v in wanted.items()}
        present = {k: v for k, v in self.table_properties(layer, name).items() if k.startswith(TAG_PREFIX)}
        changed = ", ".join(f"{_quoted(k)} = {_quoted(v)}" for k, v in sorted(new.items()) if present.get(k) != v)
        gone = ", ".join(_quoted(k) for k in sorted(present.keys() - new.keys()))
        if changed:
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({changed})")
        if gone:
            self.spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ({gone})")

    def tag_tables(self, tags: dict[tuple[str, str], dict[str, str]], stored: dict[tuple[str, str], str] | None = None) -> None:
        """Give each (layer, table) exactly these tags, as table properties.

        A table that isn't published yet gets its tags with its first version, and one that is no
        longer named loses them. ``stored`` names the files of tables kept outside the warehouse.
        Applying the same tags again changes nothing.
        """
        before = self.table_tags()
        if tags != before:
            rows = [(*table, k, v) for table, pairs in sorted(tags.items()) for k, v in sorted(pairs.items())]
            frame = self.spark.createDataFrame(rows, "layer string, table_name string, tag_name string, tag_value string")
            self.publish(frame.coalesce(1), *TAGS, uuid.uuid4().hex)
        paths = {(layer, n): p for layer in {t[0] for t in [*tags, *before]} for n, p in self.current_paths(layer).items()} | (stored or {})
        for table in sorted((tags.keys() | before.keys()) & paths.keys()):
            self._point_catalog(*table, paths[table])
            self._reconcile_tags(*table, tags.get(table, {}))

    # Logs -----------------------------------------------------------------------------

    def log_path(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def append_log(self, df: DataFrame, name: str, run_id: str) -> None:
        """Replace this run's rows of log ``name`` (other runs' rows stay). A run without rows
        leaves an empty part, so the log exists and an earlier try's rows are gone."""
        df.write.mode("overwrite").parquet(f"{self.log_path(name)}/{RUN_COLUMN}={_safe(run_id)}")

    def read_log(self, name: str, run_id: str | None = None) -> DataFrame | None:
        """All rows of a log, or one run's rows; None if the log does not exist."""
        try:
            df = self.spark.read.parquet(self.log_path(name))
        except AnalysisException:
            return None
        if run_id is not None:
            df = df.where(F.col(RUN_COLUMN) == _safe(run_id))
        return df.drop(RUN_COLUMN)

    def write_snapshot(self, df: DataFrame, name: str, version: str) -> int:
        """Replace a snapshot table wholly (an empty input gives an empty snapshot)."""
        return self.publish(df, "gold", name, version)
