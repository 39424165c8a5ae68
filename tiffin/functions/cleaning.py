"""Column cleaning rules.  Each maps a Column to a Column and keeps NULL as NULL
unless the rule says otherwise.  All are built-in expressions, so they run
inside whole-stage code generation and work with ANSI mode on or off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Shape of a well-formed order date before it is parsed.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII spaces; tabs and non-breaking spaces stay."""
    return F.trim(_col(c))


def upper_code(c: ColumnOrName) -> Column:
    """Trim, then upper-case: diet flag, gender and currency codes."""
    return F.upper(F.trim(_col(c)))


def lower_email(c: ColumnOrName) -> Column:
    """Trim, then lower-case an e-mail address.  No validation."""
    return F.lower(F.trim(_col(c)))


def decimal_from_text(c: ColumnOrName) -> Column:
    """Keep digits and dots, read a 32-bit float; nothing readable gives NULL.

    The rule ignores meaning: ``3.9/5`` reads as 3.95 and ``--`` as NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("float")


def integer_from_text(c: ColumnOrName) -> Column:
    """Keep digits only, read a 32-bit integer; no digits or overflow gives NULL.

    ``1K+ ratings`` reads as 1, ``349.50`` as 34950 and ``10001 to 25000`` as
    1000125000, exactly as the digit rule says.
    """
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("int")


def repair_price(c: ColumnOrName) -> Column:
    """NULL becomes 0.0, NaN and infinities become NULL, others lose their sign."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(0.0))
        .when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double"))
        .otherwise(F.abs(c))
    )


def default_if_negative(c: ColumnOrName, default) -> Column:
    """NULL or negative values become ``default``; zero and positives stay."""
    c = _col(c)
    return F.when(c >= 0, c).otherwise(F.lit(default))


def date_or_default(c: ColumnOrName, as_of: _dt.date | str) -> Column:
    """NULL or blank becomes ``as_of``; otherwise strict ``yyyy-MM-dd`` or NULL.

    The text is not trimmed before parsing, so a leading space, an unpadded
    month or another layout gives NULL rather than the default.
    """
    c = _col(c)
    as_of_lit = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))
    parsed = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(c.isNull() | (F.trim(c) == ""), as_of_lit).otherwise(parsed)


def code_or_default(c: ColumnOrName, default: str) -> Column:
    """NULL or blank becomes ``default``; anything else is trimmed and upper-cased."""
    return F.coalesce(F.nullif(upper_code(c), F.lit("")), F.lit(default))


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL (unmatched lookup or NULL attribute) with a sentinel; '' stays."""
    return F.coalesce(_col(c), F.lit(value))


def normal_form(c: ColumnOrName) -> Column:
    """Lower-case, trim white space and collapse inner white space runs to one space.

    White space is the Unicode class (tabs, line breaks, no-break spaces).

    Used to compare restaurant and city names whose case and spacing vary.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def valid_iso_date(c: ColumnOrName) -> Column:
    """The date when the untrimmed text is exactly ``yyyy-MM-dd`` and real, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
