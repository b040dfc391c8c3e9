"""Attribute strings: ``k=v&k=v`` with percent-encoded values.

Decoding rules, applied everywhere a property is read:

* split at ``&``; split each pair at its first ``=``; a pair without ``=`` is dropped;
* ``k=`` gives ``""``; when a key repeats the last one wins;
* values are percent-decoded, ``+`` stays ``+``; a value that cannot be decoded
  (``%zz``, a lone ``%``) is kept as it is;
* a null attribute string gives an empty map, so every property is null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.schema import IDENTITY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value) -> Column:
    """Percent-decode one value; ``+`` is literal and undecodable input is kept."""
    v = _col(value)
    return F.coalesce(F.try_url_decode(F.replace(v, F.lit("+"), F.lit("%2B"))), v)


def percent_encode(value) -> Column:
    """Percent-encode the UTF-8 bytes of every character except ``A-Z a-z 0-9 - . _ ~``.

    Spark's ``url_encode`` follows HTML form rules (space as ``+``, ``*`` kept, ``~``
    encoded); three replacements turn that into the unreserved set above.
    """
    enc = F.url_encode(_col(value))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def property_value(other, name: str, decode: bool = True) -> Column:
    """The value of property ``name`` in an attribute string, or null when absent."""
    prefix = name + "="
    pairs = F.split(_col(other), "&")
    hit = F.try_element_at(F.filter(pairs, lambda p: p.startswith(prefix)), F.lit(-1))
    raw = F.substring(hit, len(prefix) + 1, 1 << 30)
    return decode_value(raw) if decode else raw


def decode_properties(other, props: Iterable[str] | None = None, decode: Iterable[str] | None = None) -> Column:
    """Decode an attribute string into a ``map<string,string>``.

    ``props`` keeps only the listed keys (default all); ``decode`` names the keys whose
    values are percent-decoded (default all), the others keep their raw value.
    """
    pairs = F.filter(F.split(_col(other), "&"), lambda p: F.instr(p, "=") > 0)
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("key"),
            F.substring(p, F.instr(p, "=") + 1, 1 << 30).alias("value"),
        ),
    )
    # keep an entry only when no later entry has the same key: the last one wins
    last_wins = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
            lambda x: x["key"] == e["key"],
        ),
    )
    m = F.map_from_entries(last_wins)
    if props is not None:
        keep = [str(p) for p in props]
        m = F.map_filter(m, lambda k, v: k.isin(keep)) if keep else F.map_filter(m, lambda k, v: F.lit(False))
    if decode is None:
        m = F.transform_values(m, lambda k, v: decode_value(v))
    else:
        dec = [str(d) for d in decode]
        if dec:
            m = F.transform_values(m, lambda k, v: F.when(k.isin(dec), decode_value(v)).otherwise(v))
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(m, empty)


def with_properties(stored: DataFrame, props: Iterable[str] | None = None, decode: Iterable[str] | None = None) -> DataFrame:
    """Stored rows with ``other`` replaced by the decoded ``properties`` map."""
    return stored.select(*IDENTITY, decode_properties("other", props, decode).alias("properties"))
