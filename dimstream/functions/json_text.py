"""Strict, typed reading of JSON text, evaluated entirely inside Spark.

Landing records and topic messages arrive as JSON text of varying quality.
:func:`read_json_fields` parses each text once into Spark's VARIANT type and
checks each wanted field's JSON type before casting, so that a mistyped
value makes the whole record undecodable instead of being silently coerced.

The work is laid out as a chain of projections, each computing its columns
once: Spark does not merge a projection into the next when that would
repeat an expensive expression, so the parse, each field lookup and each
type test run once per record.  Everything is a built-in expression and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"

# A JSON string literal, escapes included (possessive to avoid backtracking).
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Bracket skeletons of one object nested at most three levels deep.  Any
# text matching this is a single object; other shapes take the exact check.
_PAIR = r"(?:\{\}|\[\])"
_LEVEL2 = rf"(?:\{{{_PAIR}*+\}}|\[{_PAIR}*+\])"
_SINGLE_OBJECT_SHALLOW = rf"^\{{{_LEVEL2}*+\}}$"

# ISO-8601 date and time: 'yyyy-MM-dd', 'T' or space, 'HH:mm:ss', an optional
# fraction of up to six digits and an optional 'Z' or +hh:mm / -hh:mm zone.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# JSON number kinds as reported by schema_of_variant.
_NUMBER_KINDS = ("BIGINT", "DECIMAL", "DOUBLE")


def strip_blank(text: Column) -> Column:
    """Remove leading and trailing JSON white space."""
    return F.btrim(text, F.lit(JSON_SPACE))


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text."""
    return F.length(F.btrim(text, F.lit(JSON_SPACE + "\x0b\x0c"))) == 0


def _closes_at_end(brackets: Column) -> Column:
    """True when the first bracket opened is closed by the last character:
    the running depth of the skeleton stays positive until its end."""
    n = F.length(brackets)
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("seen"), F.lit(False).alias("early"))

    def step(acc: Column, ch: Column) -> Column:
        depth = acc["depth"] + F.when(ch.isin("{", "["), F.lit(1)).otherwise(F.lit(-1))
        seen = acc["seen"] + 1
        early = acc["early"] | ((depth <= 0) & (seen < n))
        return F.struct(depth.alias("depth"), seen.alias("seen"), early.alias("early"))

    return (n > 0) & F.aggregate(F.split(brackets, ""), start, step, lambda acc: ~acc["early"])


def only_brace_is_last(body: Column) -> Column:
    """True when the first ``}`` of ``body`` is its last character.

    For a valid JSON value starting with ``{`` this alone proves that the
    object ends at the last character, so the bracket skeleton is only
    needed for bodies with nested objects or braces inside strings.
    """
    return F.instr(body, "}") == F.length(body)


def bracket_skeleton(body: Column) -> Column:
    """The brackets of ``body`` outside string literals."""
    return F.regexp_replace(F.regexp_replace(body, _JSON_STRING, ""), r"[^\[\]{}]", "")


def single_object(body: Column, variant: Column, skeleton: Column) -> Column:
    """True when ``body`` (already stripped) is exactly one JSON object.

    ``variant`` is its parse, which succeeds on a valid first value even when
    text follows.  ``skeleton`` holds the brackets outside string literals
    and may be NULL when :func:`only_brace_is_last` holds.  The object must
    end at the last character.
    """
    shape_ok = (
        F.when(only_brace_is_last(body), F.lit(True))
        .when(skeleton.rlike(_SINGLE_OBJECT_SHALLOW), F.lit(True))
        .otherwise(_closes_at_end(skeleton))
    )
    ok = variant.isNotNull() & body.startswith("{") & body.endswith("}") & shape_ok
    return F.coalesce(ok, F.lit(False))


@dataclass(frozen=True)
class JsonField:
    """A field to read: ``path`` like ``$.user_id`` or ``$.device.os``;
    ``kind`` one of:

    ``text``      a JSON string as is, or a number as its JSON text;
    ``string``    a JSON string only;
    ``timestamp`` ISO-8601 text (see :data:`ISO_TIMESTAMP`), UTC when no zone;
    ``int``       a JSON integer that fits in 32 bits;
    ``object``    true when the field holds an object.

    A missing field or JSON null gives NULL and is acceptable; any other
    value makes the record undecodable.
    """

    name: str
    path: str
    kind: str


def _kind(sub: Column) -> Column:
    return F.regexp_extract(F.schema_of_variant(sub), r"^[A-Z]+", 0)


def number_text(body: Column, name: str) -> Column:
    """The number held by the top-level field ``name`` as it is written in
    ``body``, a valid JSON object; empty text when the field is not found,
    as with a name written with escapes or values nested over three deep.

    A parsed number loses its spelling (``1.50``, ``1e3``).  The pattern steps
    over whole strings and nested values, so that only top-level names match;
    of a repeated name the last one counts, as in the parse.
    """
    nested = r"[{\[](?:" + _JSON_STRING + r"|[^\"{}\[\]]++)*+[}\]]"
    for _ in range(2):
        nested = r"[{\[](?:" + _JSON_STRING + r"|[^\"{}\[\]]++|" + nested + r")*+[}\]]"
    key = '"' + re.escape(name) + r'"\s*+:\s*+'
    skipped = rf"(?:(?!{key})(?:{_JSON_STRING}|[^\"{{}}\[\]]++|{nested}))*+"
    return F.regexp_extract(body, rf"^\{{(?:{skipped}{key}(-?[0-9][0-9.eE+-]*+)?+)++", 1)


def _raw(field: JsonField, sub: Column, kind: Column, body: Column) -> Column:
    if field.kind == "text":
        text = F.variant_get(sub, "$", "string")
        written = F.nullif(number_text(body, field.path.removeprefix("$.")), F.lit(""))
        return F.when(kind == "STRING", text).when(kind.isin(*_NUMBER_KINDS), F.coalesce(written, text))
    if field.kind in ("string", "timestamp"):
        return F.when(kind == "STRING", F.variant_get(sub, "$", "string"))
    if field.kind == "int":
        return F.when(kind == "BIGINT", F.try_variant_get(sub, "$", "int"))
    if field.kind == "object":
        return kind == "OBJECT"
    raise ValueError(f"unknown JSON field kind {field.kind!r}")


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text into a timestamp; text without a zone is UTC.

    NULL when the text does not have the accepted shape or names an
    impossible date or time.  Independent of the session time zone.
    """
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text into a date; NULL for any other text and for
    days that do not exist."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def _typed(field: JsonField, raw: Column, kind: Column) -> tuple[Column, Column]:
    absent = kind.isNull() | (kind == "VOID")
    if field.kind == "timestamp":
        value = iso_timestamp(raw)
        return value, absent | value.isNotNull()
    if field.kind == "object":
        return raw, absent | raw
    return raw, absent | raw.isNotNull()


def read_json_fields(df: DataFrame, text: str, fields: Sequence[JsonField], ok: str = "json_ok") -> DataFrame:
    """Add one typed column per field and a boolean ``ok`` column.

    ``ok`` is true when ``text`` is exactly one JSON object (white space
    around it allowed) and every field has an acceptable JSON type.  Field
    columns are NULL unless ``ok``.  Field names must not collide with the
    input's columns.
    """
    keep = [F.col(c) for c in df.columns]
    staged = df.select(*keep, strip_blank(F.col(text)).alias("__b"))
    staged = staged.select(
        *keep,
        "__b",
        F.try_parse_json(F.col("__b")).alias("__v"),
        F.when(~only_brace_is_last(F.col("__b")), bracket_skeleton(F.col("__b"))).alias("__sk"),
    )
    # The exact depth check (a lambda, evaluated without code generation)
    # gets a projection of its own so that it does not hold back the rest.
    staged = staged.select(*keep, "__b", "__v", single_object(F.col("__b"), F.col("__v"), F.col("__sk")).alias("__obj"))
    staged = staged.select(
        *keep,
        "__b",
        "__obj",
        *[F.variant_get(F.col("__v"), f.path, "variant").alias(f"__s{i}") for i, f in enumerate(fields)],
    )
    staged = staged.select(
        *keep,
        "__b",
        "__obj",
        *[F.col(f"__s{i}") for i in range(len(fields))],
        *[_kind(F.col(f"__s{i}")).alias(f"__k{i}") for i in range(len(fields))],
    )
    staged = staged.select(
        *keep,
        "__obj",
        *[F.col(f"__k{i}") for i in range(len(fields))],
        *[_raw(f, F.col(f"__s{i}"), F.col(f"__k{i}"), F.col("__b")).alias(f"__r{i}") for i, f in enumerate(fields)],
    )
    typed = [_typed(f, F.col(f"__r{i}"), F.col(f"__k{i}")) for i, f in enumerate(fields)]
    staged = staged.select(
        *keep,
        "__obj",
        *[value.alias(f"__x{i}") for i, (value, _) in enumerate(typed)],
        *[F.coalesce(good, F.lit(False)).alias(f"__o{i}") for i, (_, good) in enumerate(typed)],
    )
    all_ok = F.col("__obj")
    for i in range(len(fields)):
        all_ok = all_ok & F.col(f"__o{i}")
    staged = staged.select(*keep, *[F.col(f"__x{i}") for i in range(len(fields))], all_ok.alias(ok))
    out = staged.select(
        *keep,
        *[F.when(F.col(ok), F.col(f"__x{i}")).alias(f.name) for i, f in enumerate(fields)],
        F.col(ok),
    )
    return fence(out)


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being copied into the projections above.

    Spark pushes a filter on a derived column below the projection that
    derives it, substituting the whole expression -- here the JSON parse
    and every type test -- into the filter, where it runs again.  Filters
    cannot be pushed below a generator's output, so passing the rows
    through a one-element ``inline`` stops them here.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
