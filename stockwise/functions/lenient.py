"""Lenient parsing of raw extract text.

ERP extracts carry numbers with thousands separators and junk, flags in
many spellings and dates in several layouts.  The loading rules: a junk
number reads as 0, only TRUE/YES/1 is a true flag, and a date is tried
as ISO, then month-first, then day-first, then as a spreadsheet serial
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

MONEY = DecimalType(18, 4)

# Raw date text that means "no date".
NO_DATE_TEXT = ["", "nan", "n/a"]
# Date layouts tried in order on the first 10 characters.
DATE_LAYOUTS = ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy"]
# Spreadsheet serial days are counted from this day, and only serials
# strictly between these bounds are read as dates.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN, SERIAL_MAX = 30000, 60000
# Flag spellings read as true (after trim and upper-casing).
TRUE_FLAGS = ["TRUE", "YES", "1"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for null, empty or all-space text."""
    return F.coalesce(F.trim(_c(col)), F.lit("")) == ""


def _number_text(col: Column | str) -> Column:
    return F.trim(F.regexp_replace(_c(col), ",", ""))


def lenient_number(col: Column | str, dtype=MONEY) -> Column:
    """Commas dropped, then parsed; blank or unparsable gives 0."""
    return F.coalesce(_number_text(col).try_cast(dtype), F.lit(0).cast(dtype))


def number_failed(col: Column | str, dtype=MONEY) -> Column:
    """True when a non-blank raw number did not parse."""
    text = _number_text(col)
    return (F.coalesce(text, F.lit("")) != "") & text.try_cast(dtype).isNull()


def lenient_flag(col: Column | str) -> Column:
    """True only for TRUE, YES or 1 in any case; Y and 1.0 are false."""
    return F.coalesce(F.upper(F.trim(_c(col))).isin(TRUE_FLAGS), F.lit(False))


def _date_parts(col: Column | str):
    text = F.trim(_c(col))
    blank = text.isNull() | F.lower(text).isin(NO_DATE_TEXT)
    head = F.substring(text, 1, 10)
    parsed = F.coalesce(*[F.try_to_date(head, p) for p in DATE_LAYOUTS])
    serial = text.try_cast(DoubleType())
    from_serial = F.when(
        (serial > SERIAL_MIN) & (serial < SERIAL_MAX),
        F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(serial).cast("int")),
    )
    return blank, F.coalesce(parsed, from_serial)


def lenient_date(col: Column | str) -> Column:
    """Date from ISO, M/d/yyyy, d/M/yyyy or a serial; else null."""
    blank, value = _date_parts(col)
    return F.when(~blank, value)


def date_failed(col: Column | str) -> Column:
    """True when a raw date that is not blank, nan or N/A did not parse."""
    blank, value = _date_parts(col)
    return ~blank & value.isNull()


def lenient_number_sql(col: str) -> str:
    text = f"trim(replace({col}, ',', ''))"
    return f"coalesce(TRY_CAST({text} AS DECIMAL(18,4)), CAST(0 AS DECIMAL(18,4)))"


def number_failed_sql(col: str) -> str:
    text = f"trim(replace({col}, ',', ''))"
    return f"(coalesce({text}, '') <> '' AND TRY_CAST({text} AS DECIMAL(18,4)) IS NULL)"


def lenient_flag_sql(col: str) -> str:
    return f"coalesce(upper(trim({col})) IN ('TRUE', 'YES', '1'), false)"


def _date_value_sql(col: str) -> str:
    t = f"trim({col})"
    head = f"left({t}, 10)"
    num = f"TRY_CAST({t} AS DOUBLE)"
    # DuckDB's strptime tolerates trailing blanks; the rule does not.
    ok = f"{head} = rtrim({head})"
    return (
        f"coalesce(CASE WHEN {ok} THEN coalesce(CAST(try_strptime({head}, '%Y-%m-%d') AS DATE),"
        f" CAST(try_strptime({head}, '%m/%d/%Y') AS DATE),"
        f" CAST(try_strptime({head}, '%d/%m/%Y') AS DATE)) END,"
        f" CASE WHEN {num} > {SERIAL_MIN} AND {num} < {SERIAL_MAX}"
        f" THEN DATE '{SERIAL_EPOCH}' + CAST(floor({num}) AS INTEGER) END)"
    )


def _date_blank_sql(col: str) -> str:
    return f"({col} IS NULL OR lower(trim({col})) IN ('', 'nan', 'n/a'))"


def lenient_date_sql(col: str) -> str:
    return f"(CASE WHEN {_date_blank_sql(col)} THEN NULL ELSE {_date_value_sql(col)} END)"


def date_failed_sql(col: str) -> str:
    return f"(NOT {_date_blank_sql(col)} AND {_date_value_sql(col)} IS NULL)"
