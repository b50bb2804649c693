"""Landed extract file names: ``<Entity>_<company>_<stamp>.csv``.

The stamp is ``yyyyMMdd`` or ``yyyy_MM_dd`` and is compared as a date;
a name ending ``.partial`` was never completed and is never read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity, company, stamp digits and an optional .partial suffix.
FILE_NAME_PATTERN = r"^(.+)_([^_]+)_(\d{8}|\d{4}_\d{2}_\d{2})\.csv(\.partial)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_entity(col: Column | str) -> Column:
    return F.regexp_extract(_c(col), FILE_NAME_PATTERN, 1)


def file_company(col: Column | str) -> Column:
    return F.regexp_extract(_c(col), FILE_NAME_PATTERN, 2)


def file_stamp(col: Column | str) -> Column:
    """The file's stamp as a date, null when the name has none."""
    digits = F.regexp_replace(F.regexp_extract(_c(col), FILE_NAME_PATTERN, 3), "_", "")
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def is_partial(col: Column | str) -> Column:
    return _c(col).endswith(".partial")


def file_stamp_sql(col: str) -> str:
    digits = f"replace(regexp_extract({col}, '{FILE_NAME_PATTERN}', 3), '_', '')"
    return f"CAST(try_strptime(nullif({digits}, ''), '%Y%m%d') AS DATE)"
