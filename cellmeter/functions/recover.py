"""A second, less strict reading of payloads that the usual decoding could not use.

It accepts what has only one plausible meaning, and otherwise follows ``cellmeter.functions.decode``:

* an array of exactly one object counts as that object;
* a field that is missing takes the member whose name differs only in the case of A-Z, if there is just one;
* ``bytes`` may be a string of digits, with a minus before it or not;
* a ``timestamp`` number from 100,000,000,000 on is in milliseconds.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.decode import bytes_value, is_number, text_value, timestamp_value
from cellmeter.schemas import EVENT_FIELDS

MILLISECONDS_FROM = 100_000_000_000


def _object(text: Column) -> Column:
    """The one object in ``text``, bare or in an array of its own, as a VARIANT; else NULL."""
    # In brackets, anything after the first value is a second element or a syntax error.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    at = lambda path: F.try_variant_get(listed, path, "variant")
    is_object = lambda path: F.schema_of_variant(at(path)).startswith("OBJECT")
    alone = at("$[1]").isNull()
    return F.when(alone & is_object("$[0]"), at("$[0]")).when(
        alone & at("$[0][1]").isNull() & is_object("$[0][0]"), at("$[0][0]")
    )


def _member(members: Column, name: str) -> Column:
    alike = F.filter(
        F.map_keys(members), lambda key: F.translate(key, string.ascii_uppercase, string.ascii_lowercase) == name
    )
    only = F.when(F.size(alike) == 1, F.get(alike, F.lit(0)))
    return F.try_element_at(members, F.when(F.map_contains_key(members, name), F.lit(name)).otherwise(only))


def _bytes(member: Column, kind: Column) -> Column:
    text = F.try_variant_get(member, "$", "string")
    digits = F.when((kind == "STRING") & text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
    return F.coalesce(bytes_value(member, kind), digits)


def _timestamp(member: Column, kind: Column) -> Column:
    number = F.when(is_number(kind), F.try_variant_get(member, "$", "decimal(38,9)"))
    seconds = F.timestamp_seconds((number / 1000).cast("decimal(38,9)"))
    # Beyond this, seconds would not fit a timestamp.
    sane = number.between(MILLISECONDS_FROM, 9_223_372_036_854_000)
    return F.when(sane, seconds).when(
        F.coalesce(number < MILLISECONDS_FROM, F.lit(True)), timestamp_value(member, kind)
    )


_TYPED = {"bytes": _bytes, "timestamp": _timestamp, "app": text_value, "id": text_value, "antenna_id": text_value}


def recover_frame(records: DataFrame, text: str, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of ``records``, the five event fields read from the column ``text``, and ``parsed``."""
    found = records.select(*keep, _object(F.col(text)).alias("_object"))
    members = F.try_variant_get("_object", "$", "map<string,variant>").alias("_members")
    found = found.select(*keep, F.col("_object").isNotNull().alias("parsed"), members)
    found = found.select(*keep, "parsed", *[_member(F.col("_members"), f).alias(f"_{f}") for f in EVENT_FIELDS])
    typed = [read(F.col(f"_{f}"), F.schema_of_variant(f"_{f}")).alias(f) for f, read in _TYPED.items()]
    return found.select(*keep, F.inline(F.array(F.struct(*typed, "parsed"))))
