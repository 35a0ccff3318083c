"""Type conversions for raw feed values.

Feeds arrive with codes as text (``"1"``, ``"1.0"``, ``""``), NaN standing for
an unreadable number, and datetimes as text.  Most conversions never fail a
job on a bad value: they give NULL instead, because one bad row in a
100-million-row file must not stop the load.  ``declared`` is for loads that
must not lose a value: it stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and distance are kept as exact decimals with nine decimal places.
MONEY_TYPE = "decimal(38,9)"

# The one datetime layout the trip feeds use in text form.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Integer text to bigint; ``'1.0'``, empty and other text give NULL."""
    return _col(c).try_cast("bigint")


def lenient_int(c: Column | str) -> Column:
    """Any number to bigint, rounded half away from zero, so ``'1.0'`` is 1.

    Text that is not a number, NaN and infinities give NULL.
    """
    col = _col(c)
    number = F.when(col.cast("string").rlike(NUMBER_TEXT), col.try_cast("double"))
    return F.round(number, 0).try_cast("bigint")


def nan_to_null(c: Column | str) -> Column:
    """NaN, which marks an unreadable number, becomes NULL."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def to_money(c: Column | str) -> Column:
    """A double amount as ``decimal(38,9)``; NaN, infinities and NULL give NULL."""
    return nan_to_null(c).try_cast(MONEY_TYPE)


def parse_timestamp(c: Column | str) -> Column:
    """Text ``'YYYY-MM-DD HH:MM:SS'`` as a zoneless timestamp.

    Any other text, or an impossible date such as February 30, gives NULL.
    The value is read as written, never shifted by a session time zone.
    """
    col = _col(c)
    return F.when(col.rlike(DATETIME_TEXT), col.try_cast("timestamp_ntz"))


def default_zero(c: Column | str) -> Column:
    """A missing value becomes 0; for text, an empty string counts as missing too."""
    col = _col(c)
    return F.coalesce(F.nullif(col.cast("string"), F.lit("")).try_cast("double"), F.lit(0.0))


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Literal, case-sensitive replacement of every occurrence of ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def or_fail(c: Column | str, parsed: Column, kind: str) -> Column:
    """``parsed``; a non-NULL ``c`` that it has no value for stops the job."""
    text = _col(c).cast("string")
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"not {kind}: "), text))))


def declared(c: Column | str, kind: str) -> Column:
    """Text as the declared type ``kind``: ``bigint``, ``double``, ``timestamp_ntz`` or ``string``.

    Empty text is NULL, and so is ``NaN`` for a number.  Whole numbers may be
    written ``1.0``; datetimes are read as written, to the microsecond.  Text that
    does not fit stops the job.
    """
    text = F.nullif(_col(c), F.lit(""))
    if kind == "string":
        return text
    if kind == "bigint":
        number = F.when(text.rlike(r"^\s*[+-]?\d+(\.0*)?\s*$"), F.regexp_replace(text, r"\.0*\s*$", "").try_cast("bigint"))
        return or_fail(F.nullif(text, F.lit("NaN")), number, "a whole number")
    if kind == "double":
        return or_fail(F.nullif(text, F.lit("NaN")), F.nanvl(text.try_cast("double"), F.lit(None).cast("double")), "a number")
    if kind == "timestamp_ntz":
        written = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
        return or_fail(text, F.when(written, text.try_cast("timestamp_ntz")), "a date and time")
    raise ValueError(f"no declared type {kind}")
