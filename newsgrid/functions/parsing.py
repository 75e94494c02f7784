"""Column expressions that turn raw feed text into typed values.

Every function here builds a Catalyst expression, so parsing stays inside
whole-stage code generation.  Malformed input always becomes NULL; nothing
raises under ANSI mode because every cast is guarded by a pattern check and
done with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number, optionally signed, with surrounding spaces allowed.
WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *\z"
# A decimal or exponent-notation number, optionally signed, surrounding spaces allowed.
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
# A batch or event stamp: exactly fourteen digits, yyyyMMddHHmmss.
STAMP_14 = r"^[0-9]{14}\z"
# A compact calendar date: exactly eight digits, yyyyMMdd.
DATE_8 = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = "\t") -> Column:
    """Split a line into all of its pieces, keeping empty and trailing ones."""
    return F.split(_col(line), sep, -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based piece ``i``; NULL when absent or empty."""
    return F.nullif(F.get(fields, i), F.lit(""))


def parse_long(c: Column | str) -> Column:
    """Whole number to bigint; fractions, junk and out-of-range values give NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Whole number to a 32-bit integer; NULL when malformed or out of range."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), F.trim(c).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Decimal or exponent notation to double; words such as NaN or n/a give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double"))


def _digits(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def parse_stamp(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` as a UTC timestamp; NULL unless a valid 14-digit time."""
    c = _col(c)
    ts = F.try_make_timestamp(
        _digits(c, 1, 4), _digits(c, 5, 2), _digits(c, 7, 2),
        _digits(c, 9, 2), _digits(c, 11, 2), _digits(c, 13, 2),
        F.lit("UTC"),
    )
    return F.when(c.rlike(STAMP_14) & _real_time(c), ts)


def stamp_date(c: Column | str) -> Column:
    """The calendar date written in a valid 14-digit stamp, independent of session time zone."""
    c = _col(c)
    ntz = F.try_make_timestamp_ntz(
        _digits(c, 1, 4), _digits(c, 5, 2), _digits(c, 7, 2),
        _digits(c, 9, 2), _digits(c, 11, 2), _digits(c, 13, 2),
    )
    return F.when(c.rlike(STAMP_14) & _real_time(c), ntz.cast("date"))


def _real_year(c: Column) -> Column:
    """Year 0000 is not a calendar year (the calendar goes from 1 BC to AD 1)."""
    return F.substring(c, 1, 4) != F.lit("0000")


def _real_time(c: Column) -> Column:
    """A real year and seconds below 60 (``make_timestamp`` would roll 60 over to the next minute)."""
    return _real_year(c) & (F.substring(c, 13, 2) < F.lit("60"))


def compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` to a date; NULL unless exactly eight digits forming a real date."""
    c = _col(c)
    ntz = F.try_make_timestamp_ntz(
        _digits(c, 1, 4), _digits(c, 5, 2), _digits(c, 7, 2),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(c.rlike(DATE_8) & _real_year(c), ntz.cast("date"))


def normalize_themes(c: Column | str) -> Column:
    """Rewrite taxonomy codes into readable themes, in this fixed order:
    drop every ``TAX_``, drop every ``WB_``, turn each run of ASCII digits into
    one space, turn each ``_`` into a space.  Separators, case and repeats stay."""
    c = _col(c)
    c = F.regexp_replace(c, "TAX_", "")
    c = F.regexp_replace(c, "WB_", "")
    c = F.regexp_replace(c, "[0-9]+", " ")
    return F.regexp_replace(c, "_", " ")


def theme_pieces(themes: Column | str) -> Column:
    """A theme list as an array of stripped, non-empty themes, repeats kept."""
    pieces = F.split(_col(themes), ";", -1)
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != F.lit(""))
