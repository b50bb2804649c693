"""Column expressions shared by the operators.

Each helper returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation.  Where a reference SQL
query needs the same rule, a ``*_sql`` twin renders it for DuckDB.
"""

from stockwise.functions.codes import (
    ENTRY_TYPE_LABELS,
    decode_entry_type,
    decode_entry_type_sql,
    is_known_entry_type,
)
from stockwise.functions.lenient import (
    lenient_date,
    lenient_date_sql,
    lenient_flag,
    lenient_flag_sql,
    lenient_number,
    lenient_number_sql,
    number_failed,
    date_failed,
    is_blank,
)
from stockwise.functions.dates import promise_date, promise_date_sql
from stockwise.functions.files import file_stamp, file_stamp_sql, file_entity, file_company

__all__ = [
    "ENTRY_TYPE_LABELS",
    "decode_entry_type",
    "decode_entry_type_sql",
    "is_known_entry_type",
    "lenient_date",
    "lenient_date_sql",
    "lenient_flag",
    "lenient_flag_sql",
    "lenient_number",
    "lenient_number_sql",
    "number_failed",
    "date_failed",
    "is_blank",
    "promise_date",
    "promise_date_sql",
    "file_stamp",
    "file_stamp_sql",
    "file_entity",
    "file_company",
]
