"""Column expressions that read raw rate texts and compute changes.

Everything here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it runs inside whole-stage code generation and never
leaves the JVM. Each reader offers two error modes:

* ``on_error="null"`` (default): a text that cannot be read gives NULL.
* ``on_error="raise"``: the task fails with a readable message on the first
  such text. This does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day-first date with two-digit day and month and a four-digit year,
# hyphen separated, and nothing else.
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"

# An ISO date, accepted as a second reading of request dates.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A plain number: optional sign, digits, optional '.' fraction, optional
# exponent. Surrounding white space is allowed and ignored.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
NAN_PATTERN = r"^\s*NaN\s*$"

ON_ERROR_MODES = ("null", "raise")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text, on_error: str = "null") -> Column:
    """Read ``dd-MM-yyyy`` strictly: exact shape and a real calendar date.

    Unpadded parts, other separators, white space, suffixes and impossible
    days such as 31 February give NULL (or fail in raise mode). A NULL text
    gives NULL in both modes.
    """
    _check_mode(on_error)
    t = _col(text)
    # Turned into an ISO text, which Spark reads several times faster than a text with a format.
    iso = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    parsed = F.when(t.rlike(DAY_FIRST_PATTERN), iso.try_cast("date"))
    if on_error == "raise":
        return F.when(
            t.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unparseable day-first date: "), t)),
        ).otherwise(parsed)
    return parsed


def parse_iso_date(text) -> Column:
    """Read ``yyyy-MM-dd`` strictly; anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def is_nan_text(text) -> Column:
    """True when the text reads as NaN (white space around it ignored)."""
    return F.coalesce(_col(text).rlike(NAN_PATTERN), F.lit(False))


def read_double(text, on_error: str = "null") -> Column:
    """Read a rate text as a double, keeping NaN apart from NULL.

    Comma decimals, thousands separators, empty texts, '-', 'ND', 'null'
    and other junk give NULL (or fail in raise mode). NULL stays NULL.
    """
    _check_mode(on_error)
    t = _col(text)
    value = (
        F.when(t.rlike(NUMBER_PATTERN), F.regexp_replace(t, r"^\s+|\s+$", "").try_cast("double"))
        .when(t.rlike(NAN_PATTERN), F.lit(float("nan")))
    )
    if on_error == "raise":
        return F.when(
            t.isNotNull() & value.isNull(),
            F.raise_error(F.concat(F.lit("not a number: "), t)),
        ).otherwise(value)
    return value


def pct_change(value, prev, on_error: str = "null") -> Column:
    """Percentage change ``(value - prev) / prev * 100``, in that order.

    NULL when either side is NULL or ``prev`` is 0; NaN in gives NaN.
    In raise mode a zero divisor fails the task instead.
    """
    _check_mode(on_error)
    v, p = _col(value), _col(prev)
    change = F.when(p != 0, (v - p) / p * F.lit(100.0))
    if on_error == "raise":
        return F.when(p == 0, F.raise_error(F.lit("division by zero in percentage change"))).otherwise(change)
    return change


def round_half_up(c, places: int) -> Column:
    """Round halves away from zero, judged on the double's decimal text.

    Spark's ``round`` converts a double through its decimal string, so
    1.005 rounds to 1.01 and -0.125 to -0.13. NaN and infinities stay.
    """
    return F.round(_col(c), places)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
