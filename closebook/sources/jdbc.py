"""Reading the policy and ledger databases over JDBC.

Reads are split into `num_partitions` range queries on a numeric or date
column, so every executor pulls its own slice; column lists and filters are
applied on the DataFrame and pushed into each slice's SQL by Spark.
Connection details (URL, user, password) always come from the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from closebook import schemas
from closebook.sources.tables import Tables, conform

# Columns by whose range the large tables are read in slices.
SLICE_COLUMNS = {"policy_receipts": "fcobro", "ledger_entries": "fec_emis", "policy_covers": "row_no", "claims": "nsiniestro"}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """A remote table, read in parallel slices; `columns` and `where` reach the database.

    Slices are ranges of a column, or what each of the SQL `predicates` selects.
    """
    props = dict(properties or {})
    if predicates is not None:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    elif partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions or 1,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_jdbc_input(spark: SparkSession, url: str, table: str, name: str, **kwargs) -> DataFrame:
    """A remote table conformed to one of the close's declared input schemas."""
    df = read_jdbc(spark, url, table, **kwargs)
    lowered = {c.lower(): c for c in df.columns}
    renamed = df.select(*[df[lowered[f.name.lower()]].alias(f.name) for f in schemas.TABLES[name].fields if f.name.lower() in lowered])
    return conform(renamed, schemas.TABLES[name], schemas.REQUIRED[name], name)


class DatabaseTables(Tables):
    """The close's input tables, read from a database by the jobs that otherwise read files.

    `names` maps an input to its remote table where the two differ, and
    `slices` an input to the column whose range is cut into `n` parallel
    queries, or to a list of SQL conditions, one for each query. Ranges are
    taken from the database when a table is first used. All other tables are
    read by one query.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, names: dict | None = None, slices: dict | None = None, n: int = 8):
        super().__init__(spark, url)
        # Dates without zone, as the jobs filter them; else no filter would reach the database.
        self.properties = {"preferTimestampNTZ": "true", **(properties or {})}
        self.names, self.slices, self.n = names or {}, SLICE_COLUMNS | (slices or {}), n

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self._read(name)
        return self._cache[name]

    def _read(self, name: str) -> DataFrame:
        table, by = self.names.get(name, name), self.slices.get(name)
        conditions = self._ranges(table, by) if isinstance(by, str) else by
        return read_jdbc_input(self.spark, self.folder, table, name, properties=self.properties, predicates=conditions)

    def _ranges(self, table: str, by: str) -> list[str] | None:
        """SQL conditions that cut a table into `n` ranges of a numeric or time column; nulls go with the first."""
        columns = self.spark.read.jdbc(self.folder, table, properties=self.properties).columns
        jvm = self.spark.sparkContext._jvm
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.folder)
        column = dialect.quoteIdentifier(next(c for c in columns if c.lower() == by))
        query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
        low, high = self.spark.read.jdbc(self.folder, query, properties=self.properties).first()
        if low is None or low == high:
            return None
        cuts = [low + (high - low) * i / self.n if isinstance(low, dt.datetime) else low + (high - low) * i // self.n for i in range(1, self.n)]
        written = [dialect.compileValue(jvm.java.sql.Timestamp.valueOf(str(c))) if isinstance(c, dt.datetime) else str(c) for c in cuts]
        between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(written, written[1:])]
        return [f"{column} < {written[0]} OR {column} IS NULL", *between, f"{column} >= {written[-1]}"]
