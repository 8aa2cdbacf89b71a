"""Business rules of the close, stated as data.

Every value here is a default that the jobs take as an argument, so a
different treaty year, chart of accounts or workflow can be passed in
without code changes.
"""

from __future__ import annotations

import datetime as dt

# Default close period: the month of January 2026, both ends inclusive.
DEFAULT_F1 = dt.date(2026, 1, 1)
DEFAULT_F2 = dt.date(2026, 1, 31)

# First and last month of the history jobs (premium and reserve by month).
HISTORY_FIRST_MONTH = dt.date(2025, 7, 1)
HISTORY_LAST_MONTH = dt.date(2026, 3, 1)

# Unicode White_Space characters, removed from both ends of every key and name.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regular-expression class (Java and RE2 syntax).
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Receipt status meaning "collected", after trimming and upper-casing.
COLLECTED_STATUS = "C"

# Line name whose receipts are split by coverage, the coverage codes that keep
# it as own damage, and the line that every other motor receipt becomes.
MOTOR_LINE = "AUTOMOVIL"
OWN_DAMAGE_COVERS = ("1", "2")
MOTOR_LIABILITY_LINE = "Responsabilidad Civil Vehículos"
OWN_DAMAGE_LINE = "Casco"

# Basic motor-liability plans whose motor receipts are all liability.
BASIC_LIABILITY_PLANS = (
    "Plan Básico RCV",
    "Plan Básico RCV Particulares",
    "Plan Básico RCV Motos",
)

# Account-name markers; each is followed by one white-space character and the
# name of the line of business.
PREMIUM_MARKERS = ("PRIMAS COBRADAS -", "Prima Cobrada -")
COMMISSION_MARKERS = ("Comisiones -",)

# Commission accounts that are not insurance lines and stay out of the close.
NON_LINE_COMMISSIONS = ("Bancarios", "Sociedades de Corretaje", "Corredores de Seguros")

# Journal-line description markers that precede a receipt number.
RECEIPT_MARKERS = ("Nro_Recibo", "RECIBO")

# Quota-share treaty rates by standard line; any other line, null included, cedes 0.
CESSION_RATES = {
    "Incendio": "0.80",
    "Transporte": "0.80",
    "Combinado": "0.80",
    "Riesgo Diversos": "0.80",
    "Aviación": "0.80",
    "Naves": "0.80",
    "Todo Riesgo Industrial": "0.80",
    "Responsabilidad Civil General": "0.80",
    "Responsabilidad Civil Empresarial": "0.80",
    "Responsabilidad Civil Vehículos": "0.70",
    "Vida Individual": "0.70",
    "Seguros de Crédito": "0.55",
    "Fianzas": "0.45",
}

# Account classes of the trial-balance filing: code pattern and the sign of the
# balance (debit-normal classes add debit, credit-normal classes add credit).
ACCOUNT_CLASSES = {
    "assets": (r"^220[1-9]", "debit"),
    "liabilities_equity": (r"^(440[1-9]|4410)", "credit"),
    "expense": (r"^(3301|3321|3331|3341|3381|3395)", "debit"),
    "income": (r"^(5501|5521|5531|5541|5581|5595)", "credit"),
}

# Closing entries by the sign of the period result: (code, side) of the first
# and second row. A loss debits 44090403 and credits 559502; a profit (or zero)
# credits 44090302 and debits 339502.
LOSS_CLOSING = (("44090403", "debit"), ("559502", "credit"))
PROFIT_CLOSING = (("44090302", "credit"), ("339502", "debit"))

# Spanish month abbreviations, January first.
MONTH_LABELS = ("ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic")

# Approval workflow states in order, with their diagram nodes A to J.
WORKFLOW_STATES = (
    "Cargado",
    "En Elaboración",
    "Aprobado Área Funcional",
    "Aprobado Gerencia Actuarial",
    "Aprobado Junta Directiva",
    "Remitido a la SUDEASEG",
    "En Revisión en la SUDEASEG",
    "Devuelto Corrección / Modificación",
    "Devuelto Negado",
    "Aprobado",
)
WORKFLOW_NODES = tuple("ABCDEFGHIJ")

# Edges of the approval workflow diagram, as (from, to) states.
WORKFLOW_EDGES = (
    ("Cargado", "En Elaboración"),
    ("En Elaboración", "Aprobado Área Funcional"),
    ("Aprobado Área Funcional", "Aprobado Gerencia Actuarial"),
    ("Aprobado Gerencia Actuarial", "Aprobado Junta Directiva"),
    ("Aprobado Junta Directiva", "Remitido a la SUDEASEG"),
    ("Remitido a la SUDEASEG", "En Revisión en la SUDEASEG"),
    ("En Revisión en la SUDEASEG", "Devuelto Corrección / Modificación"),
    ("En Revisión en la SUDEASEG", "Devuelto Negado"),
    ("En Revisión en la SUDEASEG", "Aprobado"),
    ("Devuelto Corrección / Modificación", "En Revisión en la SUDEASEG"),
    ("Devuelto Negado", "En Elaboración"),
)

# Registry state of a newly loaded document and of a fully approved one.
LOADED_STATE = "Cargado"
APPROVED_STATE = "Aprobado"

# Change-feed actions.
SET_STATE_ACTION = "estado"
DELETE_ACTION = "borrar"

# Registry columns that a reviewer sees and can search.
SEARCHABLE_COLUMNS = (
    "Nombre_documento",
    "Ramo",
    "Producto",
    "Documento_numero",
    "Actuario_responsable",
    "Fecha_emision",
    "Fecha_recepcion",
    "Categoria",
    "Fecha_carga",
    "Fecha_limite",
    "Estado",
)

# Rows per page of a filing as shown for review.
PAGE_SIZE = 10

# Largest rule or dimension table that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

# Column labels of the stored receipt report, by receipt field.
RECEIPT_LABELS = {
    "cnpoliza": "Nº de Póliza",
    "ramo": "Ramo",
    "femision": "Fecha de Emision Recibo",
    "fdesde_pol": "Fecha desde Póliza",
    "fhasta_pol": "Fecha Hasta Póliza",
    "ctenedor": "Cédula Tomador",
    "cnrecibo": "Nro de Recibo",
    "fdesde": "Fecha desde Recibo",
    "fhasta": "Fecha hasta Recibo",
    "fcobro": "Fecha de Cobro",
    "cmoneda": "Moneda",
    "ptasamon_pago": "Tasa de Cambio",
    "msumabruta": "Suma Asegurada",
    "msumabrutaext": "Suma Asegurada Moneda Extranjera",
    "mprimabruta": "Prima Bruta",
    "mprimabrutaext": "Prima Bruta Moneda Extranjera",
    "pcomision": "Porcentaje de Comisión",
    "mcomision": "Monto de Comisión",
    "mcomisionext": "Monto Comision Extranjera",
    "mpcedida": "Prima Cedida en Reaseguro",
    "mpcedidaext": "Prima Cedida Moneda Extranjera",
    "mpfp": "Prima Cedida Facultativo",
    "mpfpext": "Prima Cedida Facultativo Moneda Extranjera",
    "mpret": "Prima Retenida",
    "mpretext": "Prima Retenida Moneda Extranjera",
}
