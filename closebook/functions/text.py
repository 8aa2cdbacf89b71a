"""Column functions for the text found in policy, ledger and sheet extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, no-break spaces, ...)."""
    return F.btrim(_col(c), F.lit(rules.WHITESPACE_CHARS))


# Column metadata of keys that are stored without white space around them.
TRIMMED = "trimmed"


def trimmed_key(df: DataFrame, name: str) -> Column:
    """A trimmed text key. One stored that way is taken as it is, which keeps its table's buckets usable."""
    return F.col(name) if df.schema[name].metadata.get(TRIMMED) else trim_ws(name).alias(name)


def normalized_status(c: Column | str) -> Column:
    """Receipt status trimmed and upper-cased, so `c`, `C ` and `C` agree."""
    return F.upper(trim_ws(c))


def _alternatives(words: tuple[str, ...]) -> str:
    return "|".join(w.replace(".", r"\.") for w in words)


def receipt_number_pattern() -> str:
    """Digits and dashes right after `Nro_Recibo` or `RECIBO` and one white-space character."""
    return rf"(?<=(?:{_alternatives(rules.RECEIPT_MARKERS)}){rules.WHITESPACE_CLASS})[0-9-]+"


def name_after_pattern(markers: tuple[str, ...]) -> str:
    """The rest of a text after its first marker and one white-space character."""
    return rf"(?<=(?:{_alternatives(markers)}){rules.WHITESPACE_CLASS}).*"


def extract_first(c: Column | str, pattern: str) -> Column:
    """First match of `pattern`, or null when there is none (never an empty string)."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def receipt_number(c: Column | str) -> Column:
    """Receipt number written in a journal-line description; null when absent."""
    return extract_first(c, receipt_number_pattern())


def premium_name(c: Column | str, trim: bool = True) -> Column:
    """Line name of a premium account (`PRIMAS COBRADAS - <line>`), trimmed unless `trim=False`."""
    raw = extract_first(c, name_after_pattern(rules.PREMIUM_MARKERS))
    return trim_ws(raw) if trim else raw


def commission_name(c: Column | str, trim: bool = True) -> Column:
    """Line name of a commission account (`Comisiones - <line>`), trimmed unless `trim=False`."""
    raw = extract_first(c, name_after_pattern(rules.COMMISSION_MARKERS))
    return trim_ws(raw) if trim else raw


def account_line_name(c: Column | str) -> Column:
    """Line name after the first premium or commission marker of an account name, trimmed."""
    return trim_ws(extract_first(c, name_after_pattern(rules.PREMIUM_MARKERS + rules.COMMISSION_MARKERS)))


def lenient_amount(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """A text cell read as a number: optional minus, digits, at most one `.` and digits.

    Anything else (blank, `1.234,50`, `#N/A`, null) reads as null, never an error.
    """
    t = trim_ws(c)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), t.try_cast(dtype))


def contains_ci(c: Column | str, term: str) -> Column:
    """Case-insensitive substring test; null text never matches."""
    return F.coalesce(F.lower(_col(c)).contains(F.lower(F.lit(term))), F.lit(False))


def plain_name(name: Column) -> Column:
    """A name's letters and digits, which compare without case and accents."""
    return F.collate(F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]", ""), "UNICODE_CI_AI")
