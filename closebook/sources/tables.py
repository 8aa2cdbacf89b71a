"""Reading the close's input tables with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from closebook import schemas


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs."""


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = (), table: str = "input") -> DataFrame:
    """Check required columns and cast every declared column to its type.

    Declared columns the input lacks become typed nulls; extra columns are
    dropped. Casts to the stored type are removed by the optimizer, so
    filters and column pruning still reach the file scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in required if c not in stored]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns {missing}")
    exprs = []
    for field in schema.fields:
        name = f"`{field.name}`"
        if field.name not in stored:
            exprs.append(f"CAST(NULL AS {field.dataType.simpleString()}) AS {name}")
        elif stored[field.name] != field.dataType:
            exprs.append(f"CAST({name} AS {field.dataType.simpleString()}) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as `<folder>/<name>.parquet`."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables and conform it."""
    return conform(spark.read.parquet(table_path(folder, name)), schemas.TABLES[name], schemas.REQUIRED[name], name)


class Tables:
    """Lazy access to the input tables of one folder, e.g. `Tables(spark, path).ledger_entries`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """The input tables of a folder; a provider such as `sources.jdbc.DatabaseTables` is taken as it is."""
    return Tables(spark, source) if isinstance(source, str) else source
