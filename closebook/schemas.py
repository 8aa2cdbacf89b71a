"""Declared schemas of the close's input tables.

Inputs are read with these schemas rather than inferred ones. A table that
lacks a required column is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
RATE = T.DecimalType(5, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POLICY_RECEIPTS = _schema(
    ("cnrecibo", T.StringType()),
    ("cnpoliza", T.StringType()),
    ("cramo", T.IntegerType()),
    ("iestadorec", T.StringType()),
    ("ctenedor", T.StringType()),
    ("femision", TS),
    ("fdesde_pol", TS),
    ("fhasta_pol", TS),
    ("fdesde", TS),
    ("fhasta", TS),
    ("fcobro", TS),
    ("cmoneda", T.StringType()),
    ("ptasamon_pago", T.DecimalType(18, 6)),
    ("msumabruta", MONEY),
    ("msumabrutaext", MONEY),
    ("mprimabruta", MONEY),
    ("mprimabrutaext", MONEY),
    ("pcomision", T.DecimalType(9, 4)),
    ("mcomision", MONEY),
    ("mcomisionext", MONEY),
    ("mpcedida", MONEY),
    ("mpcedidaext", MONEY),
    ("mpfp", MONEY),
    ("mpfpext", MONEY),
    ("mpret", MONEY),
    ("mpretext", MONEY),
    ("xplan", T.StringType()),
)

RECEIPT_COVERS = _schema(
    ("cnrecibo", T.StringType()),
    ("ccober", T.StringType()),
    ("mprimacob", MONEY),
)

POLICY_COVERS = _schema(
    ("cnpoliza", T.StringType()),
    ("crecibo", T.StringType()),
    ("ccober", T.StringType()),
    ("fanopol", T.IntegerType()),
    ("fmespol", T.IntegerType()),
    ("tipo_de_ramo", T.StringType()),
    ("cobertura", T.StringType()),
    ("row_no", T.LongType()),
)

BUSINESS_LINES = _schema(("cramo", T.IntegerType()), ("xdescripcion_l", T.StringType()))

LINE_MAPPING = _schema(("ramo_original", T.StringType()), ("ramo_estandar", T.StringType()))

LEDGER_ENTRIES = _schema(
    ("co_cue", T.StringType()),
    ("fec_emis", TS),
    ("fec_reg", TS),
    ("descri", T.StringType()),
    ("monto_d", MONEY),
    ("monto_h", MONEY),
)

LEDGER_ACCOUNTS = _schema(("co_cue", T.StringType()), ("des_cue", T.StringType()))

TRIAL_BALANCE_ROWS = _schema(
    ("entidad", T.StringType()),
    ("fecha_reporte", T.DateType()),
    ("source_file", T.StringType()),
    ("row_no", T.LongType()),
    ("Codigo", T.StringType()),
    ("Saldo_inicial", T.StringType()),
    ("Debe", T.StringType()),
    ("Haber", T.StringType()),
    ("Saldo_final", T.StringType()),
)

FILING_KEYS = _schema(("clave", T.StringType()), ("ord", T.LongType()))

PRODUCT_DOCUMENTS = _schema(
    ("id", T.LongType()),
    ("Nombre_documento", T.StringType()),
    ("Ramo", T.StringType()),
    ("Producto", T.StringType()),
    ("Documento_numero", T.StringType()),
    ("Actuario_responsable", T.StringType()),
    ("Fecha_emision", T.StringType()),
    ("Fecha_recepcion", T.StringType()),
    ("Categoria", T.StringType()),
    ("Fecha_carga", T.StringType()),
    ("Fecha_limite", T.StringType()),
    ("Archivo_Real", T.StringType()),
    ("Estado", T.StringType()),
)

DOCUMENT_CHANGES = _schema(
    ("seq", T.LongType()),
    ("id", T.LongType()),
    ("accion", T.StringType()),
    ("Estado", T.StringType()),
    ("changed_at", TS),
)

DOCUMENT_UPLOADS = _schema(
    ("upload_id", T.LongType()),
    ("file_name", T.StringType()),
    ("Nombre_documento", T.StringType()),
    ("Ramo", T.StringType()),
    ("Producto", T.StringType()),
    ("Documento_numero", T.StringType()),
    ("Actuario_responsable", T.StringType()),
    ("Fecha_emision", T.DateType()),
    ("Fecha_recepcion", T.DateType()),
    ("Categoria", T.StringType()),
    ("Fecha_limite", T.DateType()),
    ("uploaded_at", TS),
    ("content", T.BinaryType()),
)

COVERAGES = _schema(("ccobertura", T.StringType()), ("xdescripcion", T.StringType()), ("xtipo", T.StringType()))

CLAIMS = _schema(
    ("nsiniestro", T.LongType()),
    ("cnpoliza", T.StringType()),
    ("cramo", T.IntegerType()),
    ("ccober", T.StringType()),
    ("focurrencia", TS),
    ("fnotificacion", TS),
    ("fcierre", TS),
    ("mestimado", MONEY),
    ("pagos", T.ArrayType(_schema(("npago", T.LongType()), ("fpago", TS), ("monto", MONEY)))),
)

TREATY_RATES = _schema(
    ("id_tasa", T.LongType()),
    ("Contrato_numero", T.StringType()),
    ("Reasegurador", T.StringType()),
    ("ramo_estandar", T.StringType()),
    ("desde", T.DateType()),
    ("hasta", T.DateType()),
    ("tasa", RATE),
)

TREATY_CHANGES = _schema(
    ("seq", T.LongType()),
    ("accion", T.StringType()),
    ("changed_at", TS),
    ("Contrato_Real", T.StringType()),
    ("Estado", T.StringType()),
    ("Serie", T.StringType()),
    ("Ramo", T.StringType()),
    ("Tipo_contrato", T.StringType()),
    ("Contrato_numero", T.StringType()),
    ("Actuario_responsable", T.StringType()),
    ("Reasegurador", T.StringType()),
    ("Fecha_emision", T.StringType()),
    ("Fecha_recepcion", T.StringType()),
    ("Fecha_limite", T.StringType()),
)

# Trial-balance cells as delivered: all text.
TRIAL_BALANCE_CELLS = ("Codigo", "Saldo_inicial", "Debe", "Haber", "Saldo_final")

TABLES: dict[str, T.StructType] = {
    "policy_receipts": POLICY_RECEIPTS,
    "receipt_covers": RECEIPT_COVERS,
    "policy_covers": POLICY_COVERS,
    "business_lines": BUSINESS_LINES,
    "line_mapping": LINE_MAPPING,
    "ledger_entries": LEDGER_ENTRIES,
    "ledger_accounts": LEDGER_ACCOUNTS,
    "trial_balance_rows": TRIAL_BALANCE_ROWS,
    "filing_keys": FILING_KEYS,
    "product_documents": PRODUCT_DOCUMENTS,
    "document_changes": DOCUMENT_CHANGES,
    "document_uploads": DOCUMENT_UPLOADS,
    "coverages": COVERAGES,
    "claims": CLAIMS,
    "treaty_rates": TREATY_RATES,
    "treaty_changes": TREATY_CHANGES,
}

# Columns a job cannot run without, per table. Other declared columns are
# filled with nulls when an extract omits them.
REQUIRED: dict[str, tuple[str, ...]] = {
    "policy_receipts": ("cnrecibo", "cramo", "iestadorec", "fcobro", "mprimabruta"),
    "receipt_covers": ("cnrecibo", "ccober"),
    "policy_covers": ("cnpoliza", "crecibo", "fanopol", "fmespol", "row_no"),
    "business_lines": ("cramo", "xdescripcion_l"),
    "line_mapping": ("ramo_original", "ramo_estandar"),
    "ledger_entries": ("co_cue", "fec_emis", "monto_d", "monto_h"),
    "ledger_accounts": ("co_cue", "des_cue"),
    "trial_balance_rows": ("entidad", "fecha_reporte", "row_no", "Codigo", "Saldo_inicial", "Debe", "Haber"),
    "filing_keys": ("clave", "ord"),
    "product_documents": ("id", "Estado", "Archivo_Real"),
    "document_changes": ("seq", "id", "accion", "Estado", "changed_at"),
    "document_uploads": ("upload_id", "file_name", "uploaded_at"),
    "coverages": ("ccobertura",),
    "claims": ("nsiniestro", "cramo", "ccober", "fnotificacion", "fcierre", "mestimado", "pagos"),
    "treaty_changes": ("seq", "accion", "changed_at", "Contrato_Real", "Estado"),
    "treaty_rates": ("Reasegurador", "ramo_estandar", "desde", "hasta", "tasa"),
}

REGISTRY_COLUMNS = tuple(f.name for f in PRODUCT_DOCUMENTS.fields)
