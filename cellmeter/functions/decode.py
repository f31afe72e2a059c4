"""Decoding of the JSON usage payload into the five typed event fields.

Rules:

* A payload that is NULL, empty, or not one complete JSON object gives five
  NULLs. Member names are matched exactly (case matters); other members are
  ignored.
* ``bytes``: a JSON integer in 64-bit range, else NULL (quoted numbers,
  fractions, null and missing all give NULL).
* ``timestamp``: an ISO-8601 string with ``Z`` or a numeric offset gives that
  instant; without a zone it is read as UTC; date and time may be separated by
  ``T`` or a space. A JSON number is seconds since 1970-01-01 UTC, so
  millisecond values land tens of millennia ahead. Anything else is NULL.
* ``app``, ``id``, ``antenna_id``: a JSON string gives its unescaped text, a
  JSON number its decimal text, anything else NULL.
* One bad field never nulls the others.

Everything is built from Spark's variant functions (``try_parse_json``,
``variant_get``, ``schema_of_variant``), so decoding runs inside the JVM with no
Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date-time: date, T or space, hours and minutes, optional seconds and
# fraction, optional zone (Z or +hh:mm / +hhmm / +hh).
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Largest magnitude of epoch seconds that still fits Spark's microsecond range.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def payload_text(value: Column) -> Column:
    """The binary payload as text (invalid UTF-8 sequences become U+FFFD)."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(value: Column) -> Column:
    """The payload as a VARIANT object, or NULL if it is not one JSON object."""
    text = payload_text(value)
    braced = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    # Inside brackets, anything after the object is a syntax error or a second element.
    listed = F.when(braced, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    return F.when(
        F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant")
    )


def _member(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL")


def bytes_value(member: Column, kind: Column) -> Column:
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(member, "$", "bigint"))


def timestamp_value(member: Column, kind: Column) -> Column:
    text = F.try_variant_get(member, "$", "string")
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    from_text = F.when(text.rlike(ISO_TIMESTAMP), F.try_to_timestamp(F.regexp_replace(zoned, " ", "T")))
    seconds = F.try_variant_get(member, "$", "decimal(38,9)")
    from_number = F.when(F.abs(seconds) <= _MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds))
    return F.when(kind == "STRING", from_text).when(is_number(kind), from_number)


def text_value(member: Column, kind: Column) -> Column:
    return F.when((kind == "STRING") | is_number(kind), F.try_variant_get(member, "$", "string"))


_TYPED = {
    "bytes": bytes_value,
    "timestamp": timestamp_value,
    "app": text_value,
    "id": text_value,
    "antenna_id": text_value,
}


def decode_frame(
    df: DataFrame,
    value: str = "value",
    keep: Sequence[str] = (),
    diagnostics: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` columns of ``df``, then the five event fields decoded from ``value``.

    The payload is parsed once per row and each member is looked up once; the
    steps are separate projections so that the parsed value is shared rather
    than re-evaluated for every field.

    ``fields`` limits decoding to some of the five fields (in payload order).
    With ``diagnostics`` two more columns follow: ``parsed`` (the payload is
    one JSON object) and ``timestamp_kind`` (the JSON type of the timestamp
    member as Spark names it, ``NULL`` for a JSON null, NULL when missing).
    """
    keep = list(keep)
    typed_fields = {f: fn for f, fn in _TYPED.items() if fields is None or f in fields}
    if diagnostics and "timestamp" not in typed_fields:
        typed_fields["timestamp"] = _TYPED["timestamp"]
    parsed = df.select(*keep, parse_payload(F.col(value)).alias("_obj"))
    members = parsed.select(
        *keep,
        F.col("_obj").isNotNull().alias("_parsed"),
        *[_member(F.col("_obj"), f).alias(f"_m_{f}") for f in typed_fields],
    )
    kinds = members.select(
        *keep,
        "_parsed",
        *[F.col(f"_m_{f}") for f in typed_fields],
        *[F.schema_of_variant(F.col(f"_m_{f}")).alias(f"_k_{f}") for f in typed_fields],
    )
    # The typed fields leave through a generator (one struct per row). A filter on
    # a decoded field cannot be pushed below a generator, so it stays above the
    # decoding instead of being rewritten into a second copy of the whole parse.
    out = [fn(F.col(f"_m_{f}"), F.col(f"_k_{f}")).alias(f) for f, fn in typed_fields.items()]
    if diagnostics:
        out += [F.col("_parsed").alias("parsed"), F.col("_k_timestamp").alias("timestamp_kind")]
    return kinds.select(*keep, F.inline(F.array(F.struct(*out))))
