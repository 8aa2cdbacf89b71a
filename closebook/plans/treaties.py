"""Registry of reinsurance contracts, built from its feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook import rules
from closebook.operators.relational import consecutive_ids

TREATY_COLUMNS = (
    "id", "Serie", "Ramo", "Tipo_contrato", "Contrato_numero", "Actuario_responsable", "Fecha_emision",
    "Fecha_recepcion", "Reasegurador", "Fecha_carga", "Fecha_limite", "Contrato_Real", "Estado",
)
NEW_CONTRACT_ACTION = "alta"


def known_contracts(changes: DataFrame) -> DataFrame:
    """What a part of the feed says of each contract: its first entry, its latest state and whether it is deleted.

    Columns Contrato_Real, id (null), entry, latest and deleted. Parts of the
    feed merge, in any order.
    """
    action = F.col("accion")
    given = [c for c in TREATY_COLUMNS if c not in ("id", "Fecha_carga", "Estado", "Contrato_Real")]
    return changes.groupBy("Contrato_Real").agg(
        F.lit(None).cast("long").alias("id"),
        F.min(F.when(action == NEW_CONTRACT_ACTION, F.struct("seq", "changed_at", *given))).alias("entry"),
        F.max(F.when((action == rules.SET_STATE_ACTION) & F.col("Estado").isNotNull(), F.struct("changed_at", "seq", "Estado"))).alias("latest"),
        F.coalesce(F.bool_or(action == rules.DELETE_ACTION), F.lit(False)).alias("deleted"),
    )


def merged_contracts(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Two parts' contracts as one; stored ids stay."""
    return stored.unionByName(more).groupBy("Contrato_Real").agg(
        F.max("id").alias("id"), F.min("entry").alias("entry"), F.max("latest").alias("latest"), F.bool_or("deleted").alias("deleted")
    )


def numbered(contracts: DataFrame, mark: int) -> DataFrame:
    """Give contracts that were added but have no id the next ones after `mark`, in the order in which they were added."""
    fresh = F.col("id").isNull() & F.col("entry").isNotNull()
    new = consecutive_ids(contracts.where(fresh).drop("id").withColumn("_seq", F.col("entry.seq")), ["_seq"], "id", start=mark + 1)
    return contracts.where(~fresh).unionByName(new.drop("_seq"))


def current_contracts(contracts: DataFrame) -> DataFrame:
    """The registry's rows: contracts that were added and not deleted, each in its latest state."""
    listed = contracts.where(F.col("id").isNotNull() & ~F.col("deleted")).select("id", "Contrato_Real", "entry.*", F.col("latest.Estado").alias("Estado"))
    return listed.withColumns(
        {"Fecha_carga": F.date_format("changed_at", "yyyy-MM-dd"), "Estado": F.coalesce("Estado", F.lit(rules.LOADED_STATE))}
    ).select(*TREATY_COLUMNS)


def treaty_registry_snapshot(changes: DataFrame) -> DataFrame:
    """Contracts that the feed added and did not delete, each with its latest state.

    Ids follow the order in which contracts were added, deleted ones included,
    so later changes never move an id. States and deletions count whenever
    they arrive; a contract added twice keeps its first entry.
    """
    return current_contracts(numbered(known_contracts(changes), 0))


# Expected result as DuckDB SQL.
TREATY_REGISTRY_SNAPSHOT_SQL = """
WITH a AS (
  SELECT * FROM (SELECT DISTINCT * FROM treaty_changes WHERE accion = 'alta')
  QUALIFY row_number() OVER (PARTITION BY Contrato_Real ORDER BY seq) = 1
),
n AS (SELECT row_number() OVER (ORDER BY seq) AS id, * FROM a),
s AS (
  SELECT Contrato_Real, Estado FROM treaty_changes WHERE accion = 'estado' AND Estado IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Contrato_Real ORDER BY changed_at DESC, seq DESC) = 1
)
SELECT n.id, Serie, Ramo, Tipo_contrato, Contrato_numero, Actuario_responsable, Fecha_emision, Fecha_recepcion, Reasegurador,
       strftime(changed_at, '%Y-%m-%d') AS Fecha_carga, Fecha_limite, n.Contrato_Real, coalesce(s.Estado, 'Cargado') AS Estado
FROM n LEFT JOIN s ON s.Contrato_Real = n.Contrato_Real
WHERE n.Contrato_Real NOT IN (SELECT Contrato_Real FROM treaty_changes WHERE accion = 'borrar')
"""
