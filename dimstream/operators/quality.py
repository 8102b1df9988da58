"""Setting malformed and keyless rows aside, and counting them.

Parsed landing rows carry a ``corrupt_record`` column that is NULL when the
line parsed.  A loadable row has parsed and has its key.  Rows are split
into clean and rejected sets whose union is exactly the input, whichever
columns a caller later selects, because the parse is an ordinary expression
and not a reader option that column pruning could change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "corrupt_record"


def _keys_present(keys: Sequence[str]) -> Column:
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return ok


def is_clean(keys: Sequence[str] = ()) -> Column:
    return F.col(CORRUPT).isNull() & _keys_present(keys)


def split_corrupt(parsed: DataFrame, required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: rows that parsed and have every ``required``
    column, and all the others."""
    clean = parsed.where(is_clean(required))
    rejected = parsed.where(~is_clean(required))
    return clean, rejected


def reject_reasons(parsed: DataFrame, keys: Sequence[str], raw: str = "line") -> DataFrame:
    """Rejected rows with the original text and a reason: ``corrupt`` for a
    line that did not parse, ``missing_key`` for a parsed row without its
    key."""
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("corrupt")).otherwise(F.lit("missing_key"))
    return parsed.where(~is_clean(keys)).select("file_path", "line_no", F.col(raw).alias("line"), reason.alias("reason"))


def audit_counts(keys: Sequence[str]) -> list[Column]:
    """Counts of parsed rows: all rows, parsed rows, corrupt rows and parsed
    rows lacking a key."""
    corrupt = F.col(CORRUPT).isNotNull()
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~corrupt).alias("parsed_rows"),
        F.count_if(corrupt).alias("corrupt_rows"),
        F.count_if(~corrupt & ~_keys_present(keys)).alias("missing_key_rows"),
    ]


def load_audit(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of :func:`audit_counts`, taken in a single pass."""
    return parsed.agg(*audit_counts(keys))
