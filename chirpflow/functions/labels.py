"""Label rules: strip, check against the three classes, map to fixed ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chirpflow.functions.text import WS

# The label domain: stripped label -> class id. Ids are fixed by this mapping, never by
# frequency or order of appearance. Comparison is case-sensitive.
LABEL_IDS = {"neg": 0, "neu": 1, "pos": 2}

# Report names of the classes, in class-id order.
CLASS_NAMES = ["Negative", "Neutral", "Positive"]

_EDGE_WS = f"^[{WS}]+|[{WS}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_label(c: Column | str) -> Column:
    """Strip whitespace at both ends, CR, tab and no-break space included.

    Spark's ``trim`` removes only spaces, which would keep the CR of CRLF exports."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def label_id(raw: Column | str, mapping: dict[str, int] | None = None) -> Column:
    """Class id of a raw label after stripping, or null when it is not a valid label."""
    mapping = LABEL_IDS if mapping is None else mapping
    stripped = strip_label(raw)
    expr = None
    for name, idx in mapping.items():
        expr = (F.when(stripped == name, F.lit(idx)) if expr is None
                else expr.when(stripped == name, F.lit(idx)))
    return expr.cast("int")
