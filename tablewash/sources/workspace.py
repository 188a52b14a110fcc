"""The folder and database where jobs write their tables.

Nothing is ever overwritten. Every write goes to a folder of its own, and a
small commit record then says which folders make up each table. All tables of
one call share one record, so readers see all of them or none, and a job that
dies midway leaves the last committed tables as they were. A DataFrame returned
here reads its own version, whatever later calls or other jobs write.

A table can be split into parts by a column, one folder for each value. A later
version then writes the parts that change and keeps the folders of all others.

Each table is also registered in the workspace's database under its name, for
SQL users; the library itself never looks tables up there. On a cluster the root
must be shared storage; by default it sits under the session's warehouse folder
(``spark.sql.warehouse.dir``). One job at a time should change a table.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewash.session import fine_shuffles
from tablewash.sources.files import matching_paths, remove_folder

DEFAULT_DATABASE = "tablewash"
COMMIT_SCHEMA = "name string, folders array<string>, schema string"


class Version(NamedTuple):
    """What makes up a table: its folders and its columns."""

    folders: list[str]
    schema: StructType


class Change(NamedTuple):
    """New rows of a table that is split by the column ``by``.

    They take the place of the parts in ``replaced`` (None: of the whole table);
    other parts are kept, and grow by their new rows if there are some.
    """

    rows: DataFrame
    by: str
    replaced: Iterable | None = None


class Workspace:
    """Named tables written by the jobs, in one database and one folder."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str = DEFAULT_DATABASE):
        self.spark = spark
        if root is None:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = f"{warehouse.rstrip('/')}/{database}_tables"
        self.root = root.rstrip("/")
        self.database = database
        self._written: list[str] = []
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # A record's folder is called <number>.<table>...<table>.<source>.<id>, so the
    # newest one of a table is found by listing names, and only that one is read.

    def _version(self, name: str, source: str | None = None) -> Version | None:
        said = f".{name}.*{_digest(source)}." if source else f".{name}."
        records = matching_paths(self.spark, f"{self.path('commits')}/*{said}*/part-*")
        if not records:
            return None
        row = self.spark.read.schema(COMMIT_SCHEMA).json(records[-1]).filter(F.col("name") == name).first()
        return Version(list(row["folders"]), StructType.fromJson(json.loads(row["schema"])))

    def _read(self, version: Version, folders: list[str] | None = None) -> DataFrame:
        folders = version.folders if folders is None else folders
        if folders:
            return self.spark.read.schema(version.schema).parquet(*folders)
        # typed NULL columns over zero rows: planned on the JVM, no Python rows
        return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in version.schema.fields])

    def exists(self, name: str) -> bool:
        """True once a version of the table is committed."""
        return bool(matching_paths(self.spark, f"{self.path('commits')}/*.{name}.*/part-*"))

    def table(self, name: str, parts: Iterable | None = None) -> DataFrame:
        """The last committed version, or only some parts of it; raises if there is none or its files are damaged."""
        version = self._version(name)
        if version is None:
            raise LookupError(f"no table {name} in {self.root}")
        if parts is None:
            return self._read(version)
        wanted = set(map(str, parts))
        return self._read(version, [f for f in version.folders if _part(f) in wanted])

    def made_from(self, name: str, source: str) -> DataFrame | None:
        """The last version of a table that was saved with this ``source``, if any."""
        version = self._version(name, source)
        return self._read(version) if version else None

    def _write(self, df: DataFrame, name: str, by: str | None = None) -> list[str]:
        folder = f"{self.path(name)}/{uuid.uuid4().hex}"
        self._written.append(folder)
        with fine_shuffles(df.sparkSession):
            if by is None:
                df.write.parquet(folder)
                return [folder]
            # AQE gathers small parts into one file each and spreads large ones
            df.hint("rebalance", by).write.partitionBy(by).parquet(folder)
        return matching_paths(self.spark, f"{folder}/{by}=*")

    def _commit(self, tables: dict[str, Version], source: str | None = None) -> dict[str, DataFrame]:
        last = matching_paths(self.spark, f"{self.path('commits')}/*")[-1:]
        number = int(last[0].rsplit("/", 1)[1].split(".")[0]) + 1 if last else 1
        rows = [F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, version.folders)).cast("array<string>").alias("folders"),
                         F.lit(version.schema.json()).alias("schema")) for name, version in tables.items()]
        record = ".".join([f"{number:012d}", *tables, _digest(source), uuid.uuid4().hex])
        self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))).write.json(f"{self.path('commits')}/{record}")
        for name, version in tables.items():
            self._register(name, version)
        return {name: self._read(version) for name, version in tables.items()}

    def _register(self, name: str, version: Version) -> None:
        """One folder becomes a table that takes inserts, several a view over them."""
        q = self.qualified(name)
        if self.spark.catalog.tableExists(q):
            kind = "VIEW" if self.spark.catalog.getTable(q).tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {kind} IF EXISTS {q}")
        if len(version.folders) > 1:
            some = ",".join(f.split(f"/{name}/", 1)[1] for f in version.folders)
            self.spark.sql(f"CREATE OR REPLACE VIEW {q} AS SELECT * FROM parquet.`{self.path(name)}/{{{some}}}`")
            return
        folder = version.folders[0] if version.folders else f"{self.path(name)}/{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.schema.fields)
        self.spark.sql(f"CREATE TABLE {q} ({columns}) USING parquet LOCATION '{_quote(folder)}'")

    def save(self, df: DataFrame, name: str, source: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it as written."""
        return self._commit({name: Version(self._write(df, name), df.schema)}, source)[name]

    def save_all(self, tables: dict[str, DataFrame | Change], source: str | None = None) -> dict[str, DataFrame]:
        """Write new versions of several tables, which may read the old ones, and publish them at once."""
        versions = {}
        for name, new in tables.items():
            if isinstance(new, DataFrame):
                versions[name] = Version(self._write(new, name), new.schema)
                continue
            old = None if new.replaced is None else self._version(name)
            gone = set(map(str, new.replaced or []))
            kept = [f for f in old.folders if _part(f) not in gone] if old else []
            columns = StructType([f for f in new.rows.schema.fields if f.name != new.by])
            versions[name] = Version(kept + self._write(new.rows, name, new.by), columns)
        return self._commit(versions, source)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table; only the new rows are written."""
        version = self._version(name)
        return self._commit({name: Version([*(version.folders if version else []), *self._write(df, name)], df.schema)})[name]

    def create_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """A typed empty table (CREATE TABLE with NULL defaults)."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self._commit({name: Version([], schema)})[name]

    def drop_old_versions(self) -> None:
        """Remove the folders that this object wrote and that no table's last version uses.

        DataFrames returned for those versions can't be read afterwards. Folders
        that other jobs or earlier runs wrote are never touched.
        """
        names = {folder.removeprefix(f"{self.root}/").split("/")[0] for folder in self._written}
        used = {f for name in names if (version := self._version(name)) for f in version.folders}
        old = [w for w in self._written if not any(w.rsplit("/", 1)[1] in f for f in used)]
        for folder in old:
            remove_folder(self.spark, folder)
        self._written = [w for w in self._written if w not in old]


def _part(folder: str) -> str:
    """The part that a folder holds, from its name ``<column>=<value>``."""
    return folder.rsplit("=", 1)[-1]


def _digest(source: str | None) -> str:
    return hashlib.sha256(source.encode()).hexdigest()[:16] if source else "none"


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
