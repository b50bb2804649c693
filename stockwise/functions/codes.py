"""Item ledger entry types.

The ERP exports an entry type either as its numeric code or as its
label, and extracts add case and spacing variants.  Every operator
decodes once, through one literal map, before filtering or grouping.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine canonical item ledger entry type labels, in code order 0-8.
ENTRY_TYPE_LABELS = [
    "Purchase",
    "Sale",
    "Positive Adjmt.",
    "Negative Adjmt.",
    "Transfer",
    "Consumption",
    "Output",
    "Assembly Consumption",
    "Assembly Output",
]

# Lookup key (trimmed, lower-cased raw value) -> canonical label.
_LOOKUP = {str(code): label for code, label in enumerate(ENTRY_TYPE_LABELS)}
_LOOKUP.update({label.lower(): label for label in ENTRY_TYPE_LABELS})


def _lookup_map() -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(_LOOKUP.items())])


def decode_entry_type(col: Column | str) -> Column:
    """Canonical label for a raw entry type; unknown values stay trimmed.

    ``'5'`` gives Consumption, ``'sale '`` gives Sale, ``'9'`` stays
    ``'9'`` and null stays null.
    """
    raw = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(F.try_element_at(_lookup_map(), F.lower(raw)), raw)


def is_known_entry_type(decoded: Column) -> Column:
    """True when an already decoded value is one of the nine labels."""
    return decoded.isin(ENTRY_TYPE_LABELS)


def decode_entry_type_sql(col: str) -> str:
    """DuckDB twin of :func:`decode_entry_type`."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in _LOOKUP.items())
    return f"(CASE lower(trim({col})) {whens} ELSE trim({col}) END)"
