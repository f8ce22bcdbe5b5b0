"""Stored tables: materialised intermediates and versioned, published Parquet tables.

Everything here lives under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session, never a machine-local folder.

* :func:`materialize` stores a small derived table once and cuts its lineage with a
  reliable checkpoint, so a lost executor does not send the job back to the raw feed.
* :class:`TableStore` keeps typed tables as Parquet folders registered in a database of
  the session catalog. Declared keys are recorded as table properties. A table is
  replaced by writing a complete new version beside the old one and then pointing the
  catalog at it in one metadata step, so readers see the old or the new version, never
  a partial one, and a failed write leaves the old version readable. The folder records
  its tables and their current versions, so a later session can open it again.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def ensure_shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder; on a local master without one, a new scratch folder.

    On a cluster the folder must be configured (a machine-local folder would not be
    visible to the executors), so a missing setting is an error there.
    """
    folder = shared_folder(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    # The setting is static once the session exists; the context's folder is not.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="epiframe-"))
    return spark.sparkContext.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, whichever kind of storage holds it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a copy whose lineage starts at the stored result.

    Meant for bounded intermediates read by several later steps: the rows are computed
    in one job and written by a reliable checkpoint to the shared folder, so a lost
    executor costs a re-read of those files, not a recomputation from the raw inputs.
    """
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


#: Versions of a table that a store keeps of those it has written: the current one, and
#: earlier ones for readers that have not finished.
KEPT_VERSIONS = 3


@dataclass(frozen=True)
class TableSpec:
    """A stored table: typed columns, primary key and foreign keys.

    ``foreign_keys`` maps a tuple of local columns to ``(parent table, parent columns,
    on_delete)`` where ``on_delete`` is ``cascade`` or ``restrict``.
    """

    name: str
    schema: StructType
    primary_key: tuple[str, ...]
    foreign_keys: dict = field(default_factory=dict)

    def ddl_columns(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


class TableStore:
    """Versioned Parquet tables under ``root``, in a catalog database of this object's own.

    Any number of sessions may read a folder; one at a time may write to it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"epiframe_{uuid.uuid4().hex[:12]}"
        self.specs: dict[str, TableSpec] = {}
        self._stages: list[str] = []
        self._versions: dict[str, list[str]] = {}
        self._current: dict[str, str] = {}
        self._views: dict[str, str] = {}
        self._records: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, name: str | None = None) -> "TableStore":
        """A new store in a fresh sub-folder of the shared checkpoint folder."""
        base = ensure_shared_folder(spark)
        if base.startswith("file:"):
            base = base[len("file:"):]
        return cls(spark, os.path.join(base, name or f"store-{uuid.uuid4().hex[:12]}"))

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "TableStore":
        """The tables and views that an earlier session published to the folder ``root``."""
        store = cls(spark, root)
        newest = store._newest_record()
        if not newest:
            raise FileNotFoundError(f"no published tables in {root}")
        record = json.loads(spark.read.text(f"{store._record_folder}/{newest:09d}.json", wholetext=True).first()[0])
        for table in record["tables"]:
            keys = {tuple(cols): (parent, tuple(pcols), rule) for cols, parent, pcols, rule in table["foreign_keys"]}
            spec = TableSpec(table["name"], StructType.fromJson(table["schema"]), tuple(table["primary_key"]), keys)
            store._declare(spec, f"{store.root}/{table['version']}")
        for name, query in record["views"].items():
            store._define_view(name, query)
        return store

    @property
    def _record_folder(self) -> str:
        return f"{self.root}/_published"

    def _newest_record(self) -> int:
        """Number of the newest record in the folder; 0 if there is none."""
        folder, files = self._hadoop(self._record_folder)
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0)

    def _record(self) -> None:
        """Record the current tables and views under the next number, whole or not at all."""
        tables = [
            {
                "name": spec.name,
                "schema": spec.schema.jsonValue(),
                "primary_key": spec.primary_key,
                "foreign_keys": [(cols, *key) for cols, key in spec.foreign_keys.items()],
                "version": self._current[spec.name].removeprefix(f"{self.root}/"),
            }
            for spec in self.specs.values()
        ]
        path = f"{self._record_folder}/{self._newest_record() + 1:09d}.json"
        draft, files = self._hadoop(f"{path}.draft")
        out = files.create(draft, True)
        out.write(bytearray(json.dumps({"tables": tables, "views": self._views}).encode()))
        out.close()
        if not files.rename(draft, self._hadoop(path)[0]):
            raise RuntimeError(f"{path} was written by another session")
        self._records.append(path)
        while len(self._records) > KEPT_VERSIONS:
            self._remove(self._records.pop(0))

    def _hadoop(self, path: str):
        """A path and its file system, whichever kind of storage holds it."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _version_path(self, name: str) -> str:
        return f"{self.root}/{name}/v-{uuid.uuid4().hex[:12]}"

    # ---------------------------------------------------------------- declaration

    def create_tables(self, specs: Sequence[TableSpec]) -> DataFrame:
        """Declare typed, empty tables with their keys; existing tables are kept.

        Returns one row per declared table: name, columns, primary key and foreign keys.
        """
        rows = []
        for spec in specs:
            fks = self._declare(spec, self._version_path(spec.name))
            rows.append((spec.name, spec.ddl_columns(), ",".join(spec.primary_key), fks))
        self._record()
        return self.spark.createDataFrame(
            rows, "table_name string, columns string, primary_key string, foreign_keys string"
        )

    def _declare(self, spec: TableSpec, path: str) -> str:
        """Declare a table whose rows lie in ``path``, unless it exists; its foreign keys as text."""
        self.specs[spec.name] = spec
        fks = ";".join(
            f"{','.join(cols)}->{parent}({','.join(pcols)}) on delete {rule}"
            for cols, (parent, pcols, rule) in spec.foreign_keys.items()
        )
        if spec.name not in self._current:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(spec.name)} ({spec.ddl_columns()}) USING parquet LOCATION '{path}' "
                f"TBLPROPERTIES ('primary_key'='{','.join(spec.primary_key)}', 'foreign_keys'='{fks}')"
            )
            self._current[spec.name] = path
        return fks

    # ---------------------------------------------------------------- reading and writing

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by position (names are ignored)."""
        df.write.insertInto(self.qualified(name), overwrite=False)

    def publish(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a complete new version of ``name`` and switch readers to it.

        The new version is written to its own folder first; only after the write
        succeeds does the catalog point at it. Returns the new version's folder.
        """
        path = self.write_version(name, df)
        self.switch(name, path)
        return path

    def write_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet visible version of ``name``; return its folder."""
        path = self._version_path(name)
        spec = self.specs.get(name)
        out = df
        if spec is not None:
            out = df.select(*[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, spec.schema.fields, strict=True)])
        out.write.mode("errorifexists").parquet(path)
        return path

    def switch(self, name: str, path: str) -> None:
        """Point ``name`` at a written version."""
        self.switch_all({name: path})

    def switch_all(self, versions: dict[str, str]) -> None:
        """Point several tables at written versions, which belong together.

        The folder gets one record for all of them. A session that opens it before that, or
        after a stop in between, sees the old version of every table.
        """
        for name, path in versions.items():
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.qualified(name))
            self._current[name] = path
        self._record()
        for name, path in versions.items():
            kept = self._versions.setdefault(name, [])
            kept.append(path)
            while len(kept) > KEPT_VERSIONS:
                self._remove(kept.pop(0))

    def _remove(self, path: str) -> None:
        """Delete a folder that this object has written itself."""
        hadoop, files = self._hadoop(path)
        files.delete(hadoop, True)

    def drop_stages(self) -> None:
        """Remove the intermediate results that :meth:`stage` has written."""
        while self._stages:
            self._remove(self._stages.pop())

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage."""
        path = f"{self.root}/_stage/{name}-{uuid.uuid4().hex[:12]}"
        self._stages.append(path)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def create_view(self, name: str, query: str) -> None:
        """A view over stored tables; ``query`` may name tables as ``{table}``."""
        self._define_view(name, query)
        self._record()

    def _define_view(self, name: str, query: str) -> None:
        self._views[name] = query
        names = {n: self.qualified(n) for n in self.specs}
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query.format(**names)}")

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run SQL over the stored tables and views, with this store's database current.

        ``args`` holds the values of named parameters (``:day``) with their types. Values
        never become part of the SQL text.
        """
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query, args=args)
        finally:
            self.spark.catalog.setCurrentDatabase("default")
