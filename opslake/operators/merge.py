"""Keyed merges that keep current-state tables, as single aggregations.

Each merge is one shuffle on the key. Rows of the stored table and of the
changes are ranked by an order struct (for example the landing sequence number)
that is kept in the table as ``_first_order`` and ``_last_order``. Because the
result depends only on the set of rows and their order values, replaying a batch,
splitting the changes into any batches or merging them in any order gives the
same table. Keys compare NULL-safe, since grouping puts NULLs in one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_ORDER = "_first_order"
LAST_ORDER = "_last_order"
ORDER_COLUMNS = (FIRST_ORDER, LAST_ORDER)


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def landing_number(landing: int) -> Column:
    """The part of a merge order that lets later landings win; numbers grow by landing."""
    return F.lit(landing).cast("bigint")


def with_order(changes: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Attach the merge order to a batch of changes."""
    o = _order_struct(order)
    return changes.withColumn(FIRST_ORDER, o).withColumn(LAST_ORDER, o)


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a merged table without its order bookkeeping."""
    return [c for c in df.columns if c not in ORDER_COLUMNS]


def strip_order(df: DataFrame) -> DataFrame:
    """A merged table as users see it."""
    return df.select(*data_columns(df))


def _union(target: DataFrame | None, changes: DataFrame) -> DataFrame:
    if target is None:
        return changes
    return target.unionByName(changes.select(*target.columns))


def upsert_columns(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                   order: Sequence[str | Column], update_cols: Sequence[str] | None,
                   order_only: Sequence[str] = ()) -> DataFrame:
    """Merge ``changes`` into ``target`` on ``keys``.

    Columns in ``update_cols`` take their value from the last row per key by
    ``order``; every other column keeps the first row's value. ``update_cols=None``
    replaces every column (the last change wins, NULLs included). Rows are never
    deleted. ``target`` may be None for a first load; it must carry the order
    columns written by an earlier merge. Columns in ``order_only`` serve the
    order and are not stored.
    """
    ranked = with_order(changes, order).drop(*order_only)
    return merge_ordered(target, ranked, keys, update_cols)


def merge_ordered(target: DataFrame | None, ranked: DataFrame, keys: Sequence[str],
                  update_cols: Sequence[str] | None) -> DataFrame:
    """``upsert_columns`` for changes that already carry their order columns."""
    rows = _union(target, ranked)
    keys = list(keys)
    cols = [c for c in data_columns(rows) if c not in keys]
    update = cols if update_cols is None else [c for c in cols if c in set(update_cols)]
    keep = [c for c in cols if c not in set(update)]
    aggs = [F.max_by(F.struct(*update, LAST_ORDER), LAST_ORDER).alias("_last")]
    if keep:
        aggs.append(F.min_by(F.struct(*keep), FIRST_ORDER).alias("_first"))
    aggs.append(F.min(FIRST_ORDER).alias(FIRST_ORDER))
    merged = rows.groupBy(*keys).agg(*aggs)
    picked = {c: F.col(f"_last.{c}") for c in update}
    picked.update({c: F.col(f"_first.{c}") for c in keep})
    return merged.select(*keys, *[picked[c].alias(c) for c in cols],
                         F.col(FIRST_ORDER), F.col(f"_last.{LAST_ORDER}").alias(LAST_ORDER))


def upsert_latest(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column], order_only: Sequence[str] = ()) -> DataFrame:
    """The last change per key replaces every column, NULLs included; nothing is deleted."""
    return upsert_columns(target, changes, keys, order, None, order_only)


def insert_if_absent(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                     order: Sequence[str | Column]) -> DataFrame:
    """The first row per key wins and rows already stored are left untouched."""
    first = upsert_columns(None, changes, keys, order, [])
    if target is None:
        return first
    keys = list(keys)
    new = first.join(target.select(*keys), on=_null_safe_on(first, target, keys), how="left_anti")
    return target.unionByName(new.select(*target.columns))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def append_events(target: DataFrame | None, events: DataFrame,
                  identity: Sequence[str]) -> DataFrame:
    """Append events whose identity is not stored yet; repeats inside one batch stay.

    Identity is a row position in a source (file, sheet, row), so reloading a
    file adds nothing while true repeats inside a report survive.
    """
    if target is None:
        return events
    fresh = events.join(target.select(*identity).distinct(),
                        on=_null_safe_on(events, target, identity), how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def conform_table(df: DataFrame, schema: str, defaults: dict[str, object] | None = None,
                  required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Shape rows to a table schema: add missing columns with defaults, cast, split rejects.

    Returns ``(rows, rejects)``; a reject is a row missing a required value or
    whose value does not cast to its column type. ``rejects`` keeps the offered
    values as text plus a ``reject_reason``.
    """
    from pyspark.sql.types import StructType

    target = StructType.fromDDL(schema)
    defaults = defaults or {}
    present = set(df.columns)
    exprs, bad = [], []
    for field in target.fields:
        if field.name in present:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            bad.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"bad {field.name}")))
        else:
            src = F.lit(None)
            cast = F.lit(None).cast(field.dataType)
        if field.name in defaults:
            cast = F.coalesce(cast, F.lit(defaults[field.name]).cast(field.dataType))
        exprs.append(cast.alias(field.name))
    for name in required:
        col = F.col(name) if name in present else F.lit(None)
        bad.append(F.when(col.isNull(), F.lit(f"missing {name}")))
    reason = F.coalesce(*bad) if bad else F.lit(None).cast("string")
    tagged = df.withColumn("reject_reason", reason)
    rows = tagged.where(F.col("reject_reason").isNull()).select(*exprs)
    rejects = tagged.where(F.col("reject_reason").isNotNull()).select(
        *[F.col(c).cast("string").alias(c) for c in df.columns], "reject_reason")
    return rows, rejects
