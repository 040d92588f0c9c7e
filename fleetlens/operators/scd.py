"""Slowly changing dimensions: stable surrogate keys, type 1 upserts, type 2 merges and
point-in-time lookups.

All of them are joins, aggregates and windows partitioned by the natural key,
so the work spreads over the cluster; new keys are numbered with the
distributed :func:`~fleetlens.operators.ranking.global_rank` rather than a
single-task ``row_number``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.ranking import global_rank

# Validity of open versions: from the start of time to the end of time.
VALID_FROM_START = dt.date(1900, 1, 1)
VALID_TO_OPEN = dt.date(9999, 12, 31)


def assign_keys(existing: DataFrame | None, members: DataFrame, natural: str, key: str) -> DataFrame:
    """Stable surrogate keys: ``(natural, key)`` for every member of ``existing`` or ``members``.

    Members already in ``existing`` keep their key; the others, in ascending
    natural-key order, get ``max(existing key) + 1, + 2, ...`` (1, 2, ... when
    there is none). Running again with the output as ``existing`` returns it
    unchanged.
    """
    ids = members.select(natural).filter(F.col(natural).isNotNull()).distinct()
    if existing is None:
        new = ids
        base = F.lit(0).cast("bigint")
        kept = None
    else:
        kept = existing.select(natural, key)
        new = ids.join(kept.select(natural), natural, "left_anti")
        base = F.coalesce(F.max(key), F.lit(0)).cast("bigint")
    offset = (kept.agg(base.alias("__base")) if kept is not None else new.sparkSession.range(1).select(
        base.alias("__base")
    ))
    ranked = global_rank(new, natural, out="__r")
    fresh = ranked.crossJoin(offset).select(natural, (F.col("__base") + F.col("__r")).cast("bigint").alias(key))
    return fresh if kept is None else kept.unionByName(fresh)


def null_safe_differs(cols: list[str], left: str, right: str) -> Column:
    """True if any of ``cols`` differs between struct-prefixed sides, NULL equal to NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return out


def scd2_merge(
    versions: DataFrame,
    changes: DataFrame,
    key: str,
    natural: str,
    tracked: list[str],
    change_id: str,
    effective: str,
    derive: dict[str, Column] | None = None,
) -> DataFrame:
    """Type 2 merge of ``changes`` into ``versions``.

    ``versions`` has ``key, natural, <tracked>, ..., valid_from, valid_to, is_current``.
    ``changes`` carries full new records: ``change_id, natural, effective, <tracked>``.
    Changes of unknown members are ignored; of several changes on one date only
    the highest ``change_id`` counts; only changes after the current version's
    ``valid_from`` apply, so merging the same changes again changes nothing. A
    change opens a version only if a tracked attribute differs (NULL equal to
    NULL) from the version current before it. ``derive`` recomputes derived
    columns (e.g. a full name) on new versions.
    """
    current = versions.filter(F.col("is_current"))
    untouched_cols = [c for c in versions.columns]
    cur = current.select(
        natural, F.col("valid_from").alias("__cur_from"), *[F.col(c).alias(f"__cur_{c}") for c in tracked]
    )
    ch = (
        changes.dropDuplicates([change_id])
        .select(change_id, natural, effective, *tracked)
        .withColumn("__rk", F.row_number().over(Window.partitionBy(natural, effective).orderBy(F.desc(change_id))))
        .filter(F.col("__rk") == 1)
        .drop("__rk")
        .join(cur, natural)
        .filter(F.col(effective) > F.col("__cur_from"))
    )
    w = Window.partitionBy(natural).orderBy(effective)
    seq = ch.select(
        natural,
        effective,
        *tracked,
        *[
            F.coalesce(
                F.lag(F.struct(*[F.col(c) for c in tracked]), 1).over(w),
                F.struct(*[F.col(f"__cur_{c}").alias(c) for c in tracked]),
            )[c].alias(f"__prev_{c}")
            for c in tracked
        ],
    )
    opened = seq.filter(null_safe_differs(tracked, "", "__prev_")).select(natural, effective, *tracked)
    first_open = opened.groupBy(natural).agg(F.min(effective).alias("__first"))
    # Close the current version of members that changed; keep all others as they are.
    closed = (
        versions.join(first_open, natural, "left")
        .withColumn(
            "valid_to",
            F.when(F.col("is_current") & F.col("__first").isNotNull(), F.col("__first")).otherwise(F.col("valid_to")),
        )
        .withColumn("is_current", F.col("is_current") & F.col("__first").isNull())
        .drop("__first")
    )
    carried = [c for c in untouched_cols if c not in tracked and c not in {key, natural, "valid_from", "valid_to", "is_current"}]
    wo = Window.partitionBy(natural).orderBy(effective)
    new_versions = opened.join(
        current.select(natural, *carried), natural
    ).select(
        natural,
        *tracked,
        *carried,
        F.col(effective).alias("valid_from"),
        F.coalesce(F.lead(effective, 1).over(wo), F.lit(VALID_TO_OPEN)).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to") == F.lit(VALID_TO_OPEN))
    if derive:
        new_versions = new_versions.withColumns(derive)
    keyed = _key_new_versions(closed, new_versions, key, natural)
    return closed.unionByName(keyed.select(*closed.columns))


def _key_new_versions(existing: DataFrame, new: DataFrame, key: str, natural: str) -> DataFrame:
    base = existing.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("__base"))
    ordered = new.withColumn("__order", F.struct(F.col(natural), F.col("valid_from")))
    ranked = global_rank(ordered, "__order", out="__r")
    return ranked.crossJoin(base).withColumn(key, (F.col("__base") + F.col("__r")).cast("bigint")).drop(
        "__base", "__r", "__order"
    )


def point_in_time(
    facts: DataFrame, versions: DataFrame, natural: str, on_date: str, take: list[str]
) -> DataFrame:
    """Left-join each fact to the version of its member valid on ``on_date``.

    ``valid_from <= on_date < valid_to``; members without a version give NULLs.
    An equi-join on the natural key with the validity range as a join
    condition, so it runs as a shuffled (or broadcast) hash or sort-merge join.
    """
    v = versions.select(
        F.col(natural).alias("__v_id"), F.col("valid_from").alias("__v_from"), F.col("valid_to").alias("__v_to"), *take
    )
    cond = (
        (F.col(natural) == F.col("__v_id"))
        & (F.col("__v_from") <= F.col(on_date))
        & (F.col(on_date) < F.col("__v_to"))
    )
    return facts.join(v, cond, "left").drop("__v_id", "__v_from", "__v_to")
