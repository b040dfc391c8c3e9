"""Text slices and escapes.  Offsets count Unicode code points, as Spark strings do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from sentence and key edges: space, tab, carriage return, line feed.
WS_CLASS = "[ \\t\\r\\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_count(text) -> Column:
    """Length in code points; a character beyond U+FFFF counts once."""
    return F.length(_col(text)).cast("bigint")


def covered_text(text, start, end) -> Column:
    """Code points ``[start, end)`` of ``text``, clipped to the text; ``''`` when empty.

    Null text gives null, so a span whose document has no text keeps a null slice.
    """
    t, s, e = _col(text), _col(start), _col(end)
    lo = F.greatest(s, F.lit(0))
    hi = F.least(e, F.length(t).cast("bigint"))
    n = F.greatest(hi - lo, F.lit(0))
    return t.substr((lo + 1).cast("int"), n.cast("int"))


def strip_ws(value) -> Column:
    """Remove leading and trailing space, tab, CR and LF."""
    return F.regexp_replace(_col(value), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def xml_escape(value) -> Column:
    """Escape ``&``, ``<`` and ``>`` for inclusion in XML text."""
    v = F.replace(_col(value), F.lit("&"), F.lit("&amp;"))
    v = F.replace(v, F.lit("<"), F.lit("&lt;"))
    return F.replace(v, F.lit(">"), F.lit("&gt;"))
