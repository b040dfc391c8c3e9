"""Column expressions used inside the jobs: all Spark built-ins, no Python on executors."""

from spanscope.functions.properties import (
    decode_properties,
    decode_value,
    percent_encode,
    property_value,
    with_properties,
)
from spanscope.functions.text import char_count, covered_text, strip_ws, xml_escape

__all__ = [
    "char_count",
    "covered_text",
    "decode_properties",
    "decode_value",
    "percent_encode",
    "property_value",
    "strip_ws",
    "with_properties",
    "xml_escape",
]
