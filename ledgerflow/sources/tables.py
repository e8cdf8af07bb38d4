"""Parquet tables: reading the landed tables and writing curated ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read the Parquet table ``name`` of ``data_dir`` as a file stream.

    A table stored as a folder is watched itself, so every part file that
    lands there arrives once. For a table stored as a single file the parent
    folder is watched and only files named like the table are taken.
    """
    table = load_table(spark, data_dir, name)
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if any(file.endswith(f"/{name}.parquet") for file in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(table_path(data_dir, name))


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Declare an empty, typed Parquet table in the session catalog."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def materialize(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Create the catalog table ``name`` from a query result."""
    df.write.mode(mode).format("parquet").saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to ``name``, binding columns by position as SQL inserts do."""
    df.write.insertInto(name, overwrite=False)


def truncate_table(spark: SparkSession, name: str) -> None:
    """Empty a catalog table and keep its schema."""
    spark.sql(f"TRUNCATE TABLE {name}")


def register_partitioned_table(
    spark: SparkSession, location: str, schema: T.StructType, partition_col: str
) -> str:
    """Register a partitioned Parquet table over ``location`` and find its partitions."""
    name = f"ledgerflow_{uuid.uuid4().hex[:12]}"
    data_cols = T.StructType([f for f in schema if f.name != partition_col])
    part = [f for f in schema if f.name == partition_col][0]
    create_table(
        spark,
        name,
        T.StructType(list(data_cols) + [part]),
        location=location,
        partition_by=(partition_col,),
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def replace_partition(
    spark: SparkSession, table: str, df: DataFrame, partition_col: str, value: int
) -> None:
    """Replace one partition of ``table`` with ``df``'s rows.

    A static-partition overwrite: the partition is cleared even when ``df``
    is empty, and every other partition keeps its files untouched.
    """
    cols = [c for c in spark.table(table).columns if c != partition_col]
    view = f"ledgerflow_src_{uuid.uuid4().hex[:12]}"
    df.select(*cols).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = {int(value)}) "
            f"SELECT {', '.join(f'`{c}`' for c in cols)} FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
