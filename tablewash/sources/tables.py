"""Scans, typed tables, snapshots and views on Spark's catalog.

A table the jobs read is a Parquet file or folder; a table they write is a
catalog table whose files live in a :class:`~tablewash.sources.workspace.Workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VarcharType, CharType

from tablewash.session import checkpoint_dir


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under a data folder: one Parquet file per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | str | None = None) -> DataFrame:
    """Read every row and column of a Parquet table; pass ``schema`` to pin it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def files_digest(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of a table's files: their paths, sizes and modification times. No row is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
             .select("path", "length", "modificationTime"))
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns)),
                    F.sum(F.xxhash64(F.lit("files"), *files.columns).cast("decimal(38,0)"))).first()
    return "/".join(map(str, row))


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop a table, view or temp view without failing when it is absent."""
    if "." not in name and spark.catalog.dropTempView(name):
        return
    spark.sql(f"DROP VIEW IF EXISTS {name}") if _is_view(spark, name) else \
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _is_view(spark: SparkSession, name: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    return spark.catalog.getTable(name).tableType == "VIEW"


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by position and convert each to the target type.

    Conversions are ANSI casts, so text that does not fit a number raises,
    and doubles round half away from zero into decimals. CHAR/VARCHAR
    lengths are enforced: a longer value raises instead of being cut.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns for a {len(schema.fields)}-column table")
    out = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(src)
        dtype = field.dataType
        if isinstance(dtype, (VarcharType, CharType)):
            c = c.cast("string")
            c = F.when(F.length(c) > dtype.length, F.raise_error(F.concat(
                F.lit(f"value too long for {field.name} ({dtype.length}): "), c))).otherwise(c)
            out.append(c.alias(field.name))
        else:
            out.append(c.cast(dtype).alias(field.name))
    return df.select(*out)


def create_temp_table(df: DataFrame, name: str, schema: StructType | str) -> DataFrame:
    """Session-scoped typed snapshot (a temp table), behind a temp view.

    The rows are converted by position and written by a reliable
    checkpoint into the shared checkpoint folder, so later changes to the
    source tables leave the snapshot as it was and a lost executor cannot
    lose it.
    """
    spark = df.sparkSession
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    checkpoint_dir(spark)
    snap = cast_by_position(df, schema).checkpoint(eager=True)
    snap.createOrReplaceTempView(name)
    return spark.table(name)


def create_table(workspace, name: str, schema: StructType | str) -> DataFrame:
    """An empty typed table (every column NULL by default) in a workspace.

    Its files live under the workspace root, which on a cluster is shared
    storage; ``workspace`` is a :class:`~tablewash.sources.workspace.Workspace`.
    """
    return workspace.create_empty(name, schema)


def create_table_like(workspace, name: str, source: "str | DataFrame") -> DataFrame:
    """An empty table in a workspace with the schema of ``source``.

    ``source`` is a catalog table or view name, or a DataFrame such as a
    scanned Parquet table.
    """
    schema = source.schema if isinstance(source, DataFrame) else workspace.spark.table(source).schema
    return workspace.create_empty(name, schema)


def create_view(spark: SparkSession, name: str, query: str, replace: bool = True) -> DataFrame:
    """A stored catalog view: the query is re-evaluated on every read."""
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
    spark.sql(f"{verb} {name} AS {query}")
    return spark.table(name)
