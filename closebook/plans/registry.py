"""Registry of product documents and their approval workflow.

The registry is a snapshot table; uploads and the change feed are batches.
Each edit becomes a set operation from the current snapshot and a batch to
the next snapshot: state updates are the latest change per document
(`max_by`, aggregated partially on the map side), deletes are an anti join,
and new documents get consecutive ids after the registry's high-water mark
without funnelling the batch through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules, sqlparts as S
from closebook.functions.dates import as_date, as_timestamp, ts_literal
from closebook.functions.text import contains_ci, trim_ws
from closebook.operators.relational import consecutive_ids, with_neighbors
from closebook.schemas import REGISTRY_COLUMNS
from closebook.session import checkpoint_root


def state_changes(changes: DataFrame) -> DataFrame:
    """`estado` rows of the change feed."""
    return changes.where(F.col("accion") == rules.SET_STATE_ACTION)


def latest_states(changes: DataFrame) -> DataFrame:
    """Latest state per document: greatest `changed_at`, ties to the greater `seq`.

    Rows delivered twice are identical, so they cannot change the pick.
    """
    return state_changes(changes).groupBy("id").agg(
        F.max_by("Estado", F.struct("changed_at", "seq")).alias("_latest")
    )


def deleted_ids(changes: DataFrame) -> DataFrame:
    """Documents with any delete in the feed; a delete is final."""
    return changes.where(F.col("accion") == rules.DELETE_ACTION).select("id").distinct()


def registry_set_status(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Each document takes the state of its latest change, or keeps its stored state."""
    latest = latest_states(changes).withColumn("_has", F.lit(True))
    j = registry.join(latest, "id", "left")
    estado = F.when(F.col("_has"), F.col("_latest")).otherwise(F.col("Estado"))
    return j.select(*[estado.alias(c) if c == "Estado" else F.col(c) for c in REGISTRY_COLUMNS])


def registry_delete(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry without documents that the feed deletes."""
    return registry.join(deleted_ids(changes), "id", "left_anti").select(*REGISTRY_COLUMNS)


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """State updates, then deletions."""
    return registry_delete(registry_set_status(registry, changes), changes)


def stored_name(uploaded_at: Column, file_name: Column) -> Column:
    """Stored file name: upload time in whole epoch seconds, `_`, original file name.

    The epoch is computed from the timestamp's fields, so it does not depend
    on the session time zone.
    """
    day = F.datediff(F.to_date(uploaded_at), F.lit(dt.date(1970, 1, 1))).cast("long")
    secs = day * 86400 + F.hour(uploaded_at) * 3600 + F.minute(uploaded_at) * 60 + F.second(uploaded_at)
    return F.concat(secs.cast("string"), F.lit("_"), file_name)


def registry_high_water_mark(registry: DataFrame) -> int:
    """Highest id in the registry (0 when empty); a single aggregated scalar."""
    return registry.agg(F.max("id")).first()[0] or 0


def new_documents(uploads: DataFrame, high_water_mark: int) -> DataFrame:
    """Registry rows for an upload batch, with ids after `high_water_mark` in upload order."""
    title = F.col("Nombre_documento")
    named = F.when(title.isNull() | (trim_ws(title) == ""), F.col("file_name")).otherwise(title)
    ymd = "yyyy-MM-dd"
    rows = uploads.select(
        "uploaded_at",
        "upload_id",
        named.alias("Nombre_documento"),
        "Ramo",
        "Producto",
        "Documento_numero",
        "Actuario_responsable",
        F.date_format("Fecha_emision", ymd).alias("Fecha_emision"),
        F.date_format("Fecha_recepcion", ymd).alias("Fecha_recepcion"),
        "Categoria",
        F.date_format(F.to_date("uploaded_at"), ymd).alias("Fecha_carga"),
        F.date_format("Fecha_limite", ymd).alias("Fecha_limite"),
        stored_name(F.col("uploaded_at"), F.col("file_name")).alias("Archivo_Real"),
        F.lit(rules.LOADED_STATE).alias("Estado"),
    )
    return consecutive_ids(rows, ["uploaded_at", "upload_id"], "id", start=high_water_mark + 1).select(*REGISTRY_COLUMNS)


def registry_append(registry: DataFrame, uploads: DataFrame, high_water_mark: int | None = None) -> DataFrame:
    """The registry plus one new row per upload; ids never reuse the high-water mark."""
    hwm = max(high_water_mark or 0, registry_high_water_mark(registry))
    return registry.select(*REGISTRY_COLUMNS).unionByName(new_documents(uploads, hwm))


def next_snapshot(registry: DataFrame, uploads: DataFrame, changes: DataFrame, high_water_mark: int | None = None) -> DataFrame:
    """The next registry snapshot: uploads appended, then state updates and deletions.

    Changes apply to the stored documents only; uploads receive new ids above
    the high-water mark, so no change in this feed can refer to them.
    """
    hwm = max(high_water_mark or 0, registry_high_water_mark(registry))
    return apply_changes(registry, changes).unionByName(new_documents(uploads, hwm))


def registry_search(registry: DataFrame, term: str = "rcv") -> DataFrame:
    """Documents whose visible fields contain `term`, ignoring case; an empty term matches all."""
    if term == "":
        return registry.select(*REGISTRY_COLUMNS)
    cond = None
    for c in rules.SEARCHABLE_COLUMNS:
        hit = contains_ci(c, term)
        cond = hit if cond is None else cond | hit
    return registry.where(cond).select(*REGISTRY_COLUMNS)


def registry_row_count(registry: DataFrame) -> DataFrame:
    """Documents per approval state, null as its own group."""
    return registry.groupBy("Estado").agg(F.count(F.lit(1)).alias("n_documents"))


def workflow_stage(registry: DataFrame) -> DataFrame:
    """Diagram node of each document's state (A to J), and the coarse A / B / E node."""
    nodes = F.create_map(*[F.lit(x) for pair in zip(rules.WORKFLOW_STATES, rules.WORKFLOW_NODES) for x in pair])
    estado = F.col("Estado")
    coarse = (
        F.when(estado == rules.LOADED_STATE, "A").when(estado == rules.APPROVED_STATE, "E").when(estado.isNotNull(), "B")
    )
    return registry.select("id", "Estado", F.try_element_at(nodes, estado).alias("node"), coarse.alias("coarse_node"))


def _ordered_changes(changes: DataFrame) -> DataFrame:
    """State changes once each (copies share `seq`), with the document's previous and next change.

    Changes are ordered per document by `changed_at` then `seq`. Neighbors
    come from range-partitioned order rather than a window per document, so
    a document with a very long history is still spread over many tasks.
    """
    once = state_changes(changes).select("seq", "id", "Estado", "changed_at").dropDuplicates(["seq"])
    n = with_neighbors(once, "id", ["changed_at", "seq"], prev=["Estado"], nxt=["changed_at"])
    return n.select(
        "seq",
        "id",
        "Estado",
        "changed_at",
        F.col("prev_Estado").alias("from_state"),
        F.col("next_changed_at").alias("ended_at"),
    )


def _edges(spark) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(rules.WORKFLOW_EDGES), "from_state string, to_state string"))


def workflow_transition_check(changes: DataFrame) -> DataFrame:
    """Every logged change against the workflow graph; off-graph moves are flagged."""
    o = _ordered_changes(changes)
    edges = _edges(changes.sparkSession).withColumn("_edge", F.lit(True))
    j = o.join(edges, (o["from_state"] == edges["from_state"]) & (o["Estado"] == edges["to_state"]), "left")
    on_graph = F.when(o["from_state"].isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(F.col("_edge"), F.lit(False)))
    return j.select("seq", "id", "changed_at", o["from_state"], o["Estado"].alias("to_state"), on_graph.alias("on_graph"))


def document_state_durations(changes: DataFrame) -> DataFrame:
    """How long each document stayed in each state, in hours."""
    o = _ordered_changes(changes)
    hours = F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("ended_at")) / F.lit(3.6e9)
    return o.select("seq", "id", "Estado", "changed_at", "ended_at", hours.cast("double").alias("hours"))


def workflow_reachability(changes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """State pairs (a, b) with b reachable from a over observed transitions, and the fewest hops.

    Breadth-first: each round extends the last round's new pairs by one
    edge. The pair table is bounded by the square of the number of states;
    it is checkpointed each round to keep the plan short.
    """
    checkpoint_root(changes.sparkSession)
    t = workflow_transition_check(changes)
    edges = (
        t.where(F.col("from_state").isNotNull() & F.col("to_state").isNotNull())
        .select(F.col("from_state").alias("e_from"), F.col("to_state").alias("e_to"))
        .distinct()
        .checkpoint()
    )
    reach = edges.select(F.col("e_from").alias("from_state"), F.col("e_to").alias("to_state"), F.lit(1).alias("hops"))
    frontier = reach
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        step = (
            frontier.join(edges, frontier["to_state"] == edges["e_from"])
            .select("from_state", F.col("e_to").alias("to_state"), (F.col("hops") + 1).alias("hops"))
            .join(reach.select("from_state", "to_state"), ["from_state", "to_state"], "left_anti")
            .groupBy("from_state", "to_state")
            .agg(F.min("hops").alias("hops"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reach = reach.unionByName(step).checkpoint()
        frontier = step
    return reach.select("from_state", "to_state", F.col("hops").cast("int").alias("hops"))


def registry_as_of(registry: DataFrame, changes: DataFrame, t=dt.datetime(2026, 2, 1)) -> DataFrame:
    """The registry as it stood at `t`, from the stored registry and the changes up to `t`."""
    past = changes.where(F.col("changed_at") <= ts_literal(as_timestamp(t)))
    return apply_changes(registry, past).select("id", "Estado", "Nombre_documento", "Categoria")


def overdue_documents(registry: DataFrame, changes: DataFrame, as_of=dt.date(2026, 3, 31)) -> DataFrame:
    """Documents past their deadline that are not approved, with days overdue."""
    day = F.lit(as_date(as_of))
    current = apply_changes(registry, changes)
    deadline = F.when(F.col("Fecha_limite").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("Fecha_limite", "yyyy-MM-dd"))
    return (
        current.select("id", "Estado", "Actuario_responsable", deadline.alias("deadline"))
        .where((F.col("deadline") < day) & ~F.col("Estado").eqNullSafe(rules.APPROVED_STATE))
        .select("id", "Estado", "Actuario_responsable", "deadline", F.datediff(day, F.col("deadline")).alias("days_overdue"))
    )


def attachment_table(uploads: DataFrame) -> DataFrame:
    """Uploaded files keyed by stored name, with size, SHA-256 and an empty-file flag."""
    n = F.length("content").cast("long")
    return uploads.select(
        "upload_id",
        "file_name",
        stored_name(F.col("uploaded_at"), F.col("file_name")).alias("stored_name"),
        n.alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
        (n == 0).alias("empty"),
        "content",
    )


def attachment_lookup(registry: DataFrame, attachments: DataFrame) -> DataFrame:
    """Each document's stored file, if any; one row per document even when names repeat."""
    files = attachments.groupBy("stored_name").agg(
        F.min_by(F.struct("n_bytes", "sha256"), F.col("upload_id")).alias("_f")
    )
    j = registry.join(files, registry["Archivo_Real"] == files["stored_name"], "left")
    return j.select(
        "id",
        "Archivo_Real",
        F.col("stored_name").isNotNull().alias("has_file"),
        F.col("_f.n_bytes").alias("n_bytes"),
        F.col("_f.sha256").alias("sha256"),
    )


def remove_attachments(attachments: DataFrame, registry_before: DataFrame, changes: DataFrame) -> DataFrame:
    """The attachment table without the stored files of deleted documents."""
    gone = registry_before.join(deleted_ids(changes), "id", "left_semi").select(F.col("Archivo_Real").alias("stored_name"))
    return attachments.join(gone, "stored_name", "left_anti")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL
# ---------------------------------------------------------------------------

_COLS = ", ".join(REGISTRY_COLUMNS)
_COLS_CURRENT = ", ".join("CASE WHEN l.id IS NOT NULL THEN l.latest ELSE d.Estado END AS Estado" if c == "Estado" else f"d.{c}" for c in REGISTRY_COLUMNS)


def _current_cte(change_filter: str = "true") -> str:
    return f"""
ch AS (SELECT * FROM document_changes WHERE {change_filter}),
latest AS (
  SELECT id, arg_max_null(Estado, (changed_at, seq)) AS latest FROM ch WHERE accion = 'estado' GROUP BY id
),
deleted AS (SELECT DISTINCT id FROM ch WHERE accion = 'borrar'),
status AS (SELECT {_COLS_CURRENT} FROM product_documents d LEFT JOIN latest l ON d.id = l.id),
current AS (SELECT * FROM status WHERE id NOT IN (SELECT id FROM deleted))"""


REGISTRY_SET_STATUS_SQL = f"""WITH {_current_cte()} SELECT * FROM status"""

REGISTRY_DELETE_SQL = f"""
SELECT {_COLS} FROM product_documents WHERE id NOT IN (SELECT id FROM document_changes WHERE accion = 'borrar')
"""

REGISTRY_AS_OF_SQL = f"""
WITH {_current_cte("changed_at <= TIMESTAMP '2026-02-01 00:00:00'")}
SELECT id, Estado, Nombre_documento, Categoria FROM current
"""

OVERDUE_DOCUMENTS_SQL = f"""
WITH {_current_cte()},
dl AS (
  SELECT id, Estado, Actuario_responsable,
         CASE WHEN regexp_matches(Fecha_limite, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(Fecha_limite AS DATE) END AS deadline
  FROM current
)
SELECT id, Estado, Actuario_responsable, deadline, CAST(date_diff('day', deadline, DATE '2026-03-31') AS INTEGER) AS days_overdue
FROM dl WHERE deadline < DATE '2026-03-31' AND Estado IS DISTINCT FROM 'Aprobado'
"""

_STORED_NAME = "CAST(CAST(floor(epoch(uploaded_at)) AS BIGINT) AS VARCHAR) || '_' || file_name"

REGISTRY_APPEND_SQL = f"""
SELECT {_COLS} FROM product_documents
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM product_documents) + row_number() OVER (ORDER BY uploaded_at, upload_id) AS id,
       CASE WHEN Nombre_documento IS NULL OR {S.trim('Nombre_documento')} = '' THEN file_name ELSE Nombre_documento END,
       Ramo, Producto, Documento_numero, Actuario_responsable,
       strftime(Fecha_emision, '%Y-%m-%d'), strftime(Fecha_recepcion, '%Y-%m-%d'), Categoria,
       strftime(CAST(uploaded_at AS DATE), '%Y-%m-%d'), strftime(Fecha_limite, '%Y-%m-%d'),
       {_STORED_NAME}, 'Cargado'
FROM document_uploads
"""

REGISTRY_SNAPSHOT_APPLY_SQL = f"""
WITH {_current_cte()}
SELECT * FROM current
UNION ALL
SELECT * FROM ({REGISTRY_APPEND_SQL}) WHERE id > (SELECT coalesce(max(id), 0) FROM product_documents)
"""

REGISTRY_SEARCH_SQL = f"""
SELECT {_COLS} FROM product_documents
WHERE {' OR '.join(f"coalesce(contains(lower({c}), 'rcv'), false)" for c in rules.SEARCHABLE_COLUMNS)}
"""

REGISTRY_ROW_COUNT_SQL = "SELECT Estado, count(*) AS n_documents FROM product_documents GROUP BY Estado"

WORKFLOW_STAGE_SQL = f"""
SELECT id, Estado,
       CASE {' '.join(f"WHEN Estado = '{s}' THEN '{n}'" for s, n in zip(rules.WORKFLOW_STATES, rules.WORKFLOW_NODES))} END AS node,
       CASE WHEN Estado = 'Cargado' THEN 'A' WHEN Estado = 'Aprobado' THEN 'E' WHEN Estado IS NOT NULL THEN 'B' END AS coarse_node
FROM product_documents
"""

_EDGES_VALUES = ", ".join(f"('{a}', '{b}')" for a, b in rules.WORKFLOW_EDGES)

_ORDERED = """
once AS (SELECT DISTINCT seq, id, Estado, changed_at FROM document_changes WHERE accion = 'estado'),
o AS (
  SELECT seq, id, Estado, changed_at,
         lag(Estado) OVER (PARTITION BY id ORDER BY changed_at, seq) AS from_state,
         lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, seq) AS ended_at
  FROM once
)"""

WORKFLOW_TRANSITION_CHECK_SQL = f"""
WITH {_ORDERED},
edges(f, t) AS (VALUES {_EDGES_VALUES})
SELECT seq, id, changed_at, from_state, Estado AS to_state,
       CASE WHEN from_state IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM edges WHERE f = from_state AND t = Estado) END AS on_graph
FROM o
"""

DOCUMENT_STATE_DURATIONS_SQL = f"""
WITH {_ORDERED}
SELECT seq, id, Estado, changed_at, ended_at,
       CAST(date_diff('microsecond', changed_at, ended_at) AS DOUBLE) / 3.6e9 AS hours
FROM o
"""

WORKFLOW_REACHABILITY_SQL = f"""
WITH RECURSIVE {_ORDERED},
e AS (SELECT DISTINCT from_state AS a, Estado AS b FROM o WHERE from_state IS NOT NULL AND Estado IS NOT NULL),
r(a, b, hops) AS (
  SELECT a, b, 1 FROM e
  UNION
  SELECT r.a, e.b, r.hops + 1 FROM r JOIN e ON r.b = e.a
  WHERE r.hops < (SELECT count(*) FROM (SELECT a FROM e UNION SELECT b FROM e))
)
SELECT a AS from_state, b AS to_state, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY a, b
"""

ATTACHMENT_INGEST_SQL = f"""
SELECT upload_id, file_name, {_STORED_NAME} AS stored_name, CAST(octet_length(content) AS BIGINT) AS n_bytes,
       sha256(content) AS sha256, octet_length(content) = 0 AS empty, content
FROM document_uploads
"""

ATTACHMENT_LOOKUP_SQL = f"""
WITH reg AS ({REGISTRY_APPEND_SQL}),
att AS (
  SELECT {_STORED_NAME} AS stored_name, arg_min(CAST(octet_length(content) AS BIGINT), upload_id) AS n_bytes,
         arg_min(sha256(content), upload_id) AS sha256
  FROM document_uploads GROUP BY 1
)
SELECT r.id, r.Archivo_Real, a.stored_name IS NOT NULL AS has_file, a.n_bytes, a.sha256
FROM reg r LEFT JOIN att a ON r.Archivo_Real = a.stored_name
"""

REGISTRY_AFTER_CHANGES_SQL = f"""WITH {_current_cte()} SELECT * FROM current"""
