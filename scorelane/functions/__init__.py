"""Column expressions shared by batch and streaming jobs."""

from scorelane.functions.messages import (
    agent_timestamp,
    decode_payload,
    encode_json,
    location,
    parse_json,
    utc_iso_millis,
    vector_json,
)
from scorelane.functions.text import parse_decimal, strip_blank

__all__ = [
    "agent_timestamp",
    "decode_payload",
    "encode_json",
    "location",
    "parse_decimal",
    "parse_json",
    "strip_blank",
    "utc_iso_millis",
    "vector_json",
]
