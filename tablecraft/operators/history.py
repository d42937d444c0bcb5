"""Table history rebuilt from a change table: contents as of a version or a time, and the
row changes between two versions.

A change table holds one row per (key, version) with an action (insert, update, delete)
and the row's values after the change. Every operator is one aggregation by key: ``max``
over a struct led by the version picks the latest change, and the aggregate runs
partially in every task, so a key with a long history is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.operators.ordering import previous_values, with_positions


def _latest(changes: DataFrame, values: Sequence[str], version: str, action: str,
            within: Column | None = None) -> Column:
    state = F.struct(F.col(version).alias("v"), F.col(action).alias("a"), *[F.col(c) for c in values])
    return F.max(state if within is None else F.when(within, state))


def state_at(changes: DataFrame, key: str, values: Sequence[str], upto: Column,
             version: str = "version", action: str = "action") -> DataFrame:
    """Per key, the values of its latest change for which ``upto`` holds, unless that change
    is a delete; keys without such a change are absent. Adds the change's ``version``."""
    latest = changes.filter(upto).groupBy(key).agg(_latest(changes, values, version, action).alias("__s"))
    return latest.filter(F.col("__s.a") != F.lit("delete")) \
        .select(key, *[F.col(f"__s.{c}").alias(c) for c in values], F.col("__s.v").alias(version))


def as_of_version(changes: DataFrame, key: str, values: Sequence[str], n: int,
                  version: str = "version", action: str = "action") -> DataFrame:
    return state_at(changes, key, values, F.col(version) <= F.lit(n), version, action)


def as_of_time(changes: DataFrame, key: str, values: Sequence[str], t: Column,
               committed: str = "committed_at", version: str = "version",
               action: str = "action") -> DataFrame:
    return state_at(changes, key, values, F.col(committed) <= t, version, action)


def change_feed(changes: DataFrame, key: str, values: Sequence[str], a: int, b: int,
                version: str = "version", action: str = "action") -> DataFrame:
    """Row changes between the states at versions ``a`` and ``b``: insert, delete or update
    (any value differs, NULL equal to NULL). Values come from ``b``, or from ``a`` for a
    delete. One pass over changes up to ``b`` computes both states per key."""
    upto_b = changes.filter(F.col(version) <= F.lit(b))
    per_key = upto_b.groupBy(key).agg(
        _latest(changes, values, version, action, F.col(version) <= F.lit(a)).alias("__a"),
        _latest(changes, values, version, action).alias("__b"))
    present_a = F.col("__a").isNotNull() & (F.col("__a.a") != F.lit("delete"))
    present_b = F.col("__b").isNotNull() & (F.col("__b.a") != F.lit("delete"))
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(f"__a.{c}").eqNullSafe(F.col(f"__b.{c}"))
    kind = (F.when(~present_a & present_b, F.lit("insert"))
            .when(present_a & ~present_b, F.lit("delete"))
            .when(present_a & present_b & differs, F.lit("update")))
    tagged = per_key.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
    src = F.when(F.col("change_type") == "delete", F.col("__a")).otherwise(F.col("__b"))
    return tagged.select(key, "change_type", *[src.getField(c).alias(c) for c in values])


def group_history(changes: DataFrame, key: str, group: str, value: str, block_size: int = 1024) -> DataFrame:
    """After every commit, the keys in each group and the mean of their ``value``.

    One row per version and group with at least one key: version, ``group``, committed_at
    (the version's latest), keys and mean (NULL if no key has a value).

    A change moves its key from the group it was in to its new one. These steps are summed
    per commit and group, so the running sums see at most one row per commit and group, and
    no commit's contents are ever rebuilt. A key with a long history is read in blocks of
    ``block_size`` versions.
    """
    last = changes.groupBy(key, "version").agg(F.max(F.struct("change_id", "action", group, value)).alias("__c")) \
        .select(key, "version", "__c.*")
    steps = previous_values(last, key, ["version"], F.floor(F.col("version") / block_size), ["action", group, value], "__old_")
    here = F.when(F.col("action") != "delete", 1).otherwise(0)
    before = F.when(F.col("has_previous") & (F.col("__old_action") != "delete"), -1).otherwise(0)
    moves = steps.select("version", F.inline(F.array(
        F.struct(F.col(group), F.col(value).alias("__value"), here.alias("__step")),
        F.struct(F.col(f"__old_{group}").alias(group), F.col(f"__old_{value}").alias("__value"), before.alias("__step")))))
    net = moves.where("__step != 0").groupBy("version", group).agg(
        F.sum("__step").alias("__keys"), F.sum(F.when(F.col("__value").isNotNull(), F.col("__step")).otherwise(0)).alias("__valued"),
        F.sum(F.coalesce(F.col("__value"), F.lit(0)) * F.col("__step").cast("bigint")).alias("__total"))

    commits = with_positions(changes.groupBy("version").agg(F.max("committed_at").alias("committed_at")), [F.col("version")], "__place")
    along = Window.partitionBy(group).orderBy("__place")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = net.join(commits.select("version", "__place"), "version").select(
        group, "__place", F.lead("__place").over(along).alias("__next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("__keys", "__valued", "__total")])
    # A group stays as it is until the next commit that changes it.
    until = F.coalesce("__next", commits.agg(F.count(F.lit(1))).scalar()) - 1
    held = sums.where("__keys > 0").withColumn("__place", F.explode(F.sequence("__place", until)))
    return held.join(commits, "__place").select(
        "version", group, "committed_at", F.col("__keys").alias("keys"),
        F.when(F.col("__valued") > 0, F.col("__total") / F.col("__valued")).alias("mean"))


def with_record_of_day(facts: DataFrame, day: str, base: DataFrame, edits: DataFrame, key: str, values: Sequence[str],
                       order: str = "edit_id", at: str = "edited_at") -> DataFrame:
    """Add to every fact the ``values`` that its key's record had at the end of ``day``.

    They come from the edit with the greatest ``order`` made on that day or earlier, else
    from ``base``; ``order`` tells which edit, NULL for ``base``. Facts without a day or
    with a key that ``base`` lacks get NULLs.

    Edits and facts are reduced to one row per key and day before they meet, so the window
    of a key is bounded by the number of days, however many facts and edits it has.
    """
    edited = edits.groupBy(key, F.to_date(at).alias(day)).agg(F.max(F.struct(order, *values)).alias("__edit"))
    asked = facts.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, day).distinct() \
        .withColumn("__edit", F.lit(None).cast(edited.schema["__edit"].dataType))
    days = edited.unionByName(asked).groupBy(key, day).agg(F.max("__edit").alias("__edit"))
    until = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(key, day, F.max("__edit").over(until).alias("__edit")) \
        .join(base.select(key, F.struct(*values).alias("__base")), key)
    edit = F.col("__edit")
    return facts.join(known, [key, day], "left").select(
        *facts.columns, *[F.when(edit.isNotNull(), edit[v]).otherwise(F.col("__base")[v]).alias(v) for v in values],
        edit[order].alias(order))
