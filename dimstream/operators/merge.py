"""Row-level changes to a dimension held as a DataFrame.

A merge inserts source rows whose key matches no target row, keeps target
rows that match nothing, and replaces a matched target row whole when an
update condition holds, judging each matching target row on its own; rows
with a NULL key never match, as under SQL equality.  The result is a new
version of the whole table, to be written to a fresh location (see
``dimstream.sinks.tables``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source holds two rows for one key."""


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay,
    as with SQL ``DELETE``."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def _all_present(keys: Sequence[str]) -> Column:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return present


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a non-NULL key occurs twice.

    Runs one aggregation over the source and brings back at most one key.
    """
    dup = source.where(_all_present(keys)).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"merge source holds more than one row for {shown}")


def merged_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace_when: Callable[[Column, Column], Column],
) -> DataFrame:
    """Merge ``source`` into ``target`` on equal ``keys``: one row for each row
    of the result, with its values ``before`` and ``after`` as structs
    (``before`` is NULL for an inserted row).

    ``replace_when(t, s)`` receives the target and source rows as structs and
    returns the condition under which a matched row takes the source row.
    The source must hold at most one row per non-NULL key (see
    :func:`assert_unique_keys`).

    Plan: the keyed target rows are left-joined to the source (which Spark
    broadcasts when its measured size allows, so the dimension is not
    shuffled; a shuffled left join can have a hot key split by adaptive
    execution), and the source rows whose key no target row holds are found
    with an anti join against those of them that the target holds.  Target rows with
    a NULL key can never match: they bypass both joins instead of being
    hashed into one partition.  The source is read twice, so an expensive
    source is best staged first.
    """
    cols = target.columns
    keyed = _all_present(keys)
    t = target.where(keyed).select(*keys, F.struct(*cols).alias("_t"))
    s = source.where(keyed).select(*[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)], F.struct(*cols).alias("_s"))
    cond = None
    for i, k in enumerate(keys):
        eq = F.col(k) == F.col(f"_sk{i}")
        cond = eq if cond is None else cond & eq
    tr, sr = F.col("_t"), F.col("_s")
    row = F.when(sr.isNotNull() & F.coalesce(replace_when(tr, sr), F.lit(False)), sr).otherwise(tr)
    matched_or_kept = t.join(s, cond, "left").select(tr.alias("before"), row.alias("after"))
    # The anti join also keeps source rows with a NULL key: they match nothing.
    # Only table keys that the source holds matter, and finding them leaves the
    # table where it is as long as the source's keys can be broadcast.
    target_keys = target.where(keyed).select(*keys).join(source.where(keyed).select(*keys), list(keys), "left_semi").distinct()
    inserted = source.join(target_keys, list(keys), "left_anti").select(F.struct(*cols).alias("after"))
    inserted = inserted.select(F.lit(None).cast(inserted.schema["after"].dataType).alias("before"), "after")
    unkeyed = target.where(~keyed).select(F.struct(*cols).alias("before"), F.struct(*cols).alias("after"))
    return matched_or_kept.unionByName(inserted).unionByName(unkeyed)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace_when: Callable[[Column, Column], Column],
) -> DataFrame:
    """The table after merging ``source`` into ``target``, as
    :func:`merged_rows` does, with the target's columns."""
    return merged_rows(target, source, keys, replace_when).select(*[F.col("after")[c].alias(c) for c in target.columns])


def when_newer(version_col: str, null_safe: bool = False) -> Callable[[Column, Column], Column]:
    """Replace a matched row only with a strictly newer version.

    By default a NULL version on either side blocks the update, as SQL ``>``
    does.  With ``null_safe`` a NULL target version ranks as oldest, while a
    NULL source version still never replaces."""

    def rule(t: Column, s: Column) -> Column:
        newer = s[version_col] > t[version_col]
        if null_safe:
            return s[version_col].isNotNull() & (t[version_col].isNull() | newer)
        return newer

    return rule


def when_changed(compare_cols: Sequence[str], null_safe: bool = False) -> Callable[[Column, Column], Column]:
    """Replace a matched row only when a tracked column differs.

    By default a NULL on either side is never different (SQL ``<>``).  With
    ``null_safe`` NULL equals NULL and differs from any value."""

    def rule(t: Column, s: Column) -> Column:
        changed = F.lit(False)
        for c in compare_cols:
            diff = ~(s[c].eqNullSafe(t[c])) if null_safe else (s[c] != t[c])
            changed = changed | F.coalesce(diff, F.lit(False))
        return changed

    return rule


def upsert_if_newer(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version_col: str, null_safe: bool = False,
    check_keys: bool = True,
) -> DataFrame:
    """Merge by the rule :func:`when_newer`.

    Raises :class:`DuplicateKeyError` if the source repeats a key;
    ``check_keys=False`` skips that for a source made unique before."""
    if check_keys:
        assert_unique_keys(source, keys)
    return merge(target, source, keys, when_newer(version_col, null_safe))


def upsert_if_changed(
    target: DataFrame, source: DataFrame, keys: Sequence[str], compare_cols: Sequence[str], null_safe: bool = False,
    check_keys: bool = True,
) -> DataFrame:
    """Merge by the rule :func:`when_changed`.  Repeated source keys are
    treated as by :func:`upsert_if_newer`."""
    if check_keys:
        assert_unique_keys(source, keys)
    return merge(target, source, keys, when_changed(compare_cols, null_safe))


def _fingerprint(row: Column, cols: Sequence[str]) -> Column:
    """A row's hash, in which NULLs count; 0 for no row."""
    values = [v for c in cols for v in (row[c], row[c].isNull())]
    return F.when(row.isNull(), F.lit(0)).otherwise(F.xxhash64(*values)).cast("decimal(38,0)")


def merge_log(rows: DataFrame, key: str, deleted: DataFrame | None = None) -> DataFrame:
    """Per non-NULL key: ``inserted``, ``deleted``, ``unchanged`` or
    ``updated``, from the rows of one merge (:func:`merged_rows`).

    ``deleted`` are table rows removed before the merge.  A key's rows before
    and after are compared as multisets with NULL equal to NULL, by sums of
    64-bit hashes, so no key's rows are gathered."""
    cols = rows.schema["after"].dataType.names
    if deleted is not None:
        gone = deleted.select(F.struct(*cols).alias("before"))
        rows = rows.unionByName(gone.withColumn("after", F.lit(None).cast(gone.schema["before"].dataType)))
    before, after = F.col("before"), F.col("after")
    found = rows.groupBy(F.coalesce(before[key], after[key]).alias(key)).agg(
        F.count("before").alias("_before"), F.count("after").alias("_after"),
        F.sum(_fingerprint(after, cols) - _fingerprint(before, cols)).alias("_difference"),
    )
    same = (F.col("_before") == F.col("_after")) & (F.col("_difference") == 0)
    change = (
        F.when(F.col("_before") == 0, F.lit("inserted"))
        .when(F.col("_after") == 0, F.lit("deleted"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return found.where(F.col(key).isNotNull()).select(key, change.alias("change"))


def change_log(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: ``inserted``, ``deleted``, ``unchanged`` or
    ``updated``, comparing the key's rows before and after as multisets with
    NULL equal to NULL."""
    cols = before.columns
    b = before.where(F.col(key).isNotNull()).select(*cols)
    a = after.where(F.col(key).isNotNull()).select(*cols)
    changed = b.exceptAll(a).select(key).union(a.exceptAll(b).select(key)).distinct().withColumn("_chg", F.lit(True))
    keys_b = b.select(key).distinct().withColumn("_in_b", F.lit(True))
    keys_a = a.select(key).distinct().withColumn("_in_a", F.lit(True))
    present = keys_b.join(keys_a, key, "full").join(changed, key, "left")
    change = (
        F.when(F.col("_in_b").isNull(), F.lit("inserted"))
        .when(F.col("_in_a").isNull(), F.lit("deleted"))
        .when(F.col("_chg").isNull(), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    return present.select(key, change.alias("change"))
