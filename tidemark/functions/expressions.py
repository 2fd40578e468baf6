"""Column expressions shared by every operator.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Shapes of time text accepted for event times.
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
_ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"
# Shapes of time text accepted in load files.
_LOAD_ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"

# Plain numeric text: sign, digits, optional fraction and exponent; no NaN,
# no infinity, no surrounding text.
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half(c: str | Column, places: int) -> Column:
    """Round half up (away from zero on ties) to ``places`` decimals."""
    return F.round(col_of(c).cast("double"), places)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, dtype: T.DataType | None = None) -> Column:
    """Null, or NaN for floating-point columns. An empty string is present."""
    c = col_of(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole, rounded half up; null when whole is 0."""
    return round_half(F.try_divide(part * F.lit(100.0), whole), places)


def parse_event_time(c: str | Column) -> Column:
    """Parse event time text into a UTC instant, or null.

    Accepted: ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of up to six
    digits and a ``Z`` or ``+HH:MM`` zone; ``YYYY-MM-DD HH:MM:SS`` and
    ``YYYY-MM-DD`` taken as UTC; ``MM/DD/YYYY`` taken as UTC midnight. Each value
    is parsed on its own, so results never depend on other rows.
    """
    s = col_of(c)
    return (
        F.when(s.rlike(_ISO_ZONED), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
        .when(s.rlike(_ISO_SPACE),
              F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(s.rlike(_ISO_DATE),
              F.try_to_timestamp(F.concat(s, F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(s.rlike(_US_DATE),
              F.try_to_timestamp(F.concat(s, F.lit(" 00:00:00+00:00")), F.lit("MM/dd/yyyy HH:mm:ssXXX")))
    )


def parse_load_time(c: str | Column) -> Column:
    """Parse time text of load files: ISO with ``Z`` (optionally with a fraction),
    ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` as UTC; anything else is null."""
    s = col_of(c)
    return (
        F.when(s.rlike(_LOAD_ISO_Z), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
        .when(s.rlike(_ISO_SPACE),
              F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(s.rlike(_ISO_DATE),
              F.try_to_timestamp(F.concat(s, F.lit(" 00:00:00+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """UTC midnight of a date as an instant."""
    return F.timestamp_micros(F.unix_date(col_of(d)).cast("long") * F.lit(MICROS_PER_DAY))


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))


def uuid_core(c: str | Column) -> Column:
    """Event id with a leading ``urn:`` and ``uuid:``, outer braces and hyphens removed."""
    s = col_of(c)
    s = F.regexp_replace(s, r"^(?i)urn:", "")
    s = F.regexp_replace(s, r"^(?i)uuid:", "")
    s = F.regexp_replace(s, r"^[{}]+|[{}]+$", "")
    return F.regexp_replace(s, "-", "")


def is_valid_uuid(c: str | Column) -> Column:
    """True when 32 hex digits remain after :func:`uuid_core`; null for null."""
    return uuid_core(c).rlike(r"^[0-9a-fA-F]{32}$")


def uuid_from_text(c: str | Column) -> Column:
    """Deterministic lower-case hyphenated UUID derived from a text (version-5 shaped)."""
    h = F.sha2(F.concat(F.lit("event-id:"), col_of(c)), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def numeric_or_null(c: str | Column) -> Column:
    """Double value of plain numeric text (or of a number), else null; also null beyond the range of doubles."""
    s = col_of(c).cast("string")
    value = s.try_cast("double")
    return F.when(s.rlike(NUMERIC_TEXT) & (F.abs(value) < float("inf")), value)


def collapse_ws(c: str | Column) -> Column:
    """Trim Unicode white space and collapse inner runs to one space."""
    s = F.regexp_replace(col_of(c), r"(?U)\s+", " ")
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest,
    so words restart after any non-letter (``king's`` gives ``King'S``)."""
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.when(
        col_of(c).isNotNull(),
        F.array_join(
            F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))),
            "",
        ),
    )


def double_text(c: str | Column) -> Column:
    """Shortest decimal text of a double, in plain notation below 1e16."""
    x = col_of(c)
    plain_int = (F.abs(x) >= 1e7) & (F.abs(x) < 1e16) & (x == F.floor(x))
    return F.when(plain_int, F.concat(x.cast("long").cast("string"), F.lit(".0"))).otherwise(x.cast("string"))
