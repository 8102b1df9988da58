"""Splitting CSV lines into fields with built-in regular expressions.

A field that is wholly enclosed in double quotes may hold commas, and a doubled
quote in it stands for one quote.  In any other field quotes are text, and a
comma ends it.  A line with an odd number of quotes has no fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WHOLLY_QUOTED = r'^"(?:[^"]++|"")*+"\z'
_FIELD = r'"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+'
WELL_FORMED_LINE = r'^[^"]*+(?:"[^"]*+"[^"]*+)*+\z'
# Each field together with the comma before it; a comma is put in front of
# the line so that every field, the first included, has one.
_FIELD_AFTER_COMMA = f",({_FIELD})"


def _unquote(token: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(token, r'^"|"\z', ""), '""', '"')
    return (
        F.when(token.rlike(_WHOLLY_QUOTED), inner)
        .when(token == "", F.lit(None).cast("string"))
        .otherwise(token)
    )


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line as ``array<string>``; NULL for a malformed line.

    Text is kept exactly as written (spaces included) with enclosing quotes
    removed; an empty unquoted field is NULL, an empty quoted one is ''.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.when(line.rlike(WELL_FORMED_LINE), F.transform(tokens, _unquote))


def field_count(fields: Column) -> Column:
    return F.when(fields.isNotNull(), F.size(fields))


def typed_csv(lines: DataFrame, columns: list[str], line: str = "line") -> DataFrame:
    """Read CSV lines by position into string ``columns``.

    A line parses when it is well formed and has exactly ``len(columns)``
    fields; otherwise every typed column is NULL and ``corrupt_record``
    holds the line.  Other input columns are kept.
    """
    fields = csv_fields(F.col(line))
    ok = F.coalesce(F.size(fields) == len(columns), F.lit(False))
    keep = [F.col(c) for c in lines.columns]
    return lines.select(
        *keep,
        *[F.when(ok, F.get(fields, i)).alias(c) for i, c in enumerate(columns)],
        F.when(~ok, F.col(line)).alias("corrupt_record"),
    )

