"""Column expressions for edge messages: decode, parse, validate, encode.

A message value is UTF-8 JSON such as ``{"user_id_1":A,"user_id_2":B,"timestamp":MS}``.
Parsing is strict about the payload being one JSON object, and lenient about key
order, white space and extra fields. An id field counts only when it is a JSON
integer literal that fits in 64 bits; quoted numbers, decimals such as ``1.0``,
``null`` and missing fields all give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgeflow.schemas import EDGE_EVENT_DDL, WINDOW_SECONDS

# Strict JSON: no single-quoted strings, no NaN or Infinity literals.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"
_MICROS_PER_WINDOW = WINDOW_SECONDS * 1_000_000
# The text that encode_edge writes, with numbers of any size that surely fits in 64 bits.
_NUMBER = "-?(0|[1-9][0-9]{0,17})"
_CANONICAL = rf'^\{{"user_id_1":{_NUMBER},"user_id_2":{_NUMBER},"timestamp":{_NUMBER}\}}\z'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_text(value: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))


def _ends_as_object(text: Column) -> Column:
    # The JSON reader stops after the first value. With one more value behind the
    # text, an array of exactly two shows that nothing else follows the object.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.rtrim(text, F.lit(_JSON_WHITESPACE)).endswith("}") & F.coalesce(alone, F.lit(False))


def _canonical_fields(text: Column) -> Column:
    def number(after_colon: int, end: str) -> Column:
        # Colons are counted from the end of the text.
        return F.substring_index(F.substring_index(text, ":", after_colon), end, 1).cast("bigint")

    return F.struct(number(-3, ",").alias("user_id_1"), number(-2, ",").alias("user_id_2"), number(-1, "}").alias("timestamp"))


def parse_edge(text: Column | str) -> Column:
    """Parse decoded text into ``struct<user_id_1, user_id_2, timestamp>``.

    Every field is null when the text is null, empty or not one well-formed JSON
    object; otherwise each field is parsed on its own. Canonical messages, as
    ``encode_edge`` writes them, are cut at their separators, which costs a fraction of
    what the JSON reader does; it reads all others.
    """
    text = _c(text)
    parsed = F.from_json(text, EDGE_EVENT_DDL, _STRICT_JSON)
    return F.when(text.rlike(_CANONICAL), _canonical_fields(text)).when(_ends_as_object(text), parsed).otherwise(
        F.struct(
            F.lit(None).cast("bigint").alias("user_id_1"),
            F.lit(None).cast("bigint").alias("user_id_2"),
            F.lit(None).cast("bigint").alias("timestamp"),
        )
    )


def is_json_object(text: Column | str) -> Column:
    """True when the text is one well-formed JSON object (null text gives false)."""
    text = _c(text)
    # Reading every field as text never fails on type, so a corrupt record
    # here means the JSON itself is malformed.
    probe = F.from_json(
        text,
        "user_id_1 STRING, _corrupt STRING",
        {**_STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt"},
    )
    return F.coalesce(
        text.isNotNull()
        & (F.length(text) > 0)
        & probe.isNotNull()
        & probe["_corrupt"].isNull()
        & F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith("{")
        & _ends_as_object(text),
        F.lit(False),
    )


def encode_edge(user_id_1: Column | str, user_id_2: Column | str, timestamp: Column | str) -> Column:
    """Canonical message text: fixed key order, no white space, decimal integers."""
    return F.to_json(
        F.struct(
            _c(user_id_1).cast("bigint").alias("user_id_1"),
            _c(user_id_2).cast("bigint").alias("user_id_2"),
            _c(timestamp).cast("bigint").alias("timestamp"),
        )
    )


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return F.unix_millis(_c(ts))


def arrival_window(ts: Column | str) -> Column:
    """Index of the 10-second window holding ``ts``: floor(epoch seconds / 10)."""
    micros = F.unix_micros(_c(ts))
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_WINDOW))) / F.lit(_MICROS_PER_WINDOW)).cast("bigint")
