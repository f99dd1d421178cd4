"""Text normalisation expressions.

Spark's ``trim`` removes only the space character, so tabs, newlines and
Unicode spaces from raw exports would survive it.  These helpers strip any
whitespace with a Unicode-aware Java regex and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode whitespace character, not only ASCII ones.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), _EDGE_WHITESPACE, "")


def normalize_text(col: Column | str, null_token: str | None = None) -> Column:
    """Strip surrounding whitespace and lowercase; accents and inner spaces stay.

    ``null_token`` optionally replaces NULL with a literal, for callers that
    need the textual missing-value marker some exporters write.
    """
    out = F.lower(strip_whitespace(col))
    if null_token is not None:
        out = F.coalesce(out, F.lit(null_token))
    return out
