"""Column expressions used by the operators."""

from edgeflow.functions.codec import (
    arrival_window,
    decode_text,
    encode_edge,
    epoch_millis,
    is_json_object,
    parse_edge,
)
from edgeflow.functions.props import is_falsy, text_form

__all__ = [
    "arrival_window",
    "decode_text",
    "encode_edge",
    "epoch_millis",
    "is_falsy",
    "is_json_object",
    "parse_edge",
    "text_form",
]
