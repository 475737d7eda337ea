"""Per-value validation predicates as native Spark expressions.

Every predicate takes a ``Column`` and returns a boolean ``Column`` that is
never NULL, so a rule can be combined with ``&`` and used in a ``filter``
without silently losing rows whose check evaluated to NULL.

All of them run inside whole-stage codegen: no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written plainly: optional sign, digits with an
# optional point and fraction (or a point and digits), optional exponent.
# No spaces, underscores, letters or special values.
NUMERIC_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal literal as a decimal parser reads it after trimming white space:
# single underscores may group digits; NaN, sNaN, Inf and Infinity are
# accepted in any case with an optional sign.
_DIGITS = r"[0-9](_?[0-9])*"
DECIMAL_PATTERN = (
    rf"^[+-]?(({_DIGITS}([.]({_DIGITS})?)?|[.]{_DIGITS})([eE][+-]?{_DIGITS})?"
    r"|(?i:s?nan|inf|infinity))$"
)

_INF = float("inf")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite_double(d: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return F.coalesce(F.abs(d) < F.lit(_INF), F.lit(False))  # NaN sorts above infinity


def numeric_rule(c: Column | str) -> Column:
    """The numeric rule: text that is a plain, finite number.

    Fractions pass (``0.24``, ``12.0``, ``2.29e-06``); ``NaN``, ``inf``,
    ``1d``, ``' 7 '``, ``1_000`` and the empty text fail, as do
    a trailing line break and NULL.
    """
    s = _as_col(c).cast("string")
    return F.coalesce(s.rlike(NUMERIC_PATTERN) & is_finite_double(s.try_cast("double")), F.lit(False))


def not_null_rule(c: Column | str) -> Column:
    """Passes every value but NULL: the empty text, white space and ``NaN`` are values."""
    return _as_col(c).isNotNull()


def decimal_rule(c: Column | str) -> Column:
    """Passes text that parses as a decimal, special values included."""
    s = F.regexp_replace(_as_col(c).cast("string"), r"^\s+|\s+$", "")
    return F.coalesce(s.rlike(DECIMAL_PATTERN), F.lit(False))


def non_empty_text_rule(c: Column | str) -> Column:
    """Fails only the empty text; NULL and white space pass."""
    s = _as_col(c).cast("string")
    return F.coalesce(F.length(s) > 0, F.lit(True))
