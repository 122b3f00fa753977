"""SCD1 dimensions: one current row per key, overwritten on change, never deleted.

Two equivalent ways to build a dimension:

* :func:`merge` applies one staged snapshot to the current dimension with a
  single full outer join (what the nightly run does);
* :func:`replay` applies a whole series of snapshots in one pass, with a
  window over each key's (few) appearances, instead of one join per snapshot.

Audit columns follow one of three policies (see :class:`Dimension`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions import any_differs

STAMPED = "stamped"    # create_dt stamped on insert, update_dt stamped on change only
RELOADED = "reloaded"  # create_dt and update_dt both taken from the snapshot on insert and change
SOURCED = "sourced"    # create_dt from the snapshot on insert; update_dt from it on insert and change

# Start of the states that held before the first snapshot of a series.
BEFORE = dt.date(1000, 1, 1)


@dataclass(frozen=True)
class Dimension:
    """A dimension: key, tracked attributes and audit policy.

    Staged snapshots carry ``create_dt`` and ``update_dt`` already set to the
    values the policy takes from them.
    """

    name: str
    key: str
    tracked: tuple[str, ...]
    policy: str

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked, "create_dt", "update_dt"]


TERMINALS = Dimension("terminals", "terminal_id", ("terminal_type", "terminal_city", "terminal_address"), STAMPED)
CARDS = Dimension("cards", "card_num", ("account_num",), RELOADED)
ACCOUNTS = Dimension("accounts", "account_num", ("valid_to", "client"), SOURCED)
CLIENTS = Dimension("clients", "client_id", ("last_name", "first_name", "patronymic", "date_of_birth",
                                             "passport_num", "passport_valid_to", "phone"), SOURCED)


def merge(spec: Dimension, dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Apply one snapshot (unique, non-null keys) to a dimension: insert new keys, overwrite changed ones.

    One full outer join on the key. A changed key takes every tracked value,
    NULL included; audit-only differences change nothing; keys missing from
    the snapshot stay.
    """
    d = dim.select(*[F.col(c).alias(f"d_{c}") for c in spec.columns], F.lit(True).alias("_in_dim"))
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in spec.columns], F.lit(True).alias("_in_snap"))
    joined = d.join(s, F.col(f"d_{spec.key}") == F.col(f"s_{spec.key}"), "full")
    in_dim = F.coalesce(F.col("_in_dim"), F.lit(False))
    in_snap = F.coalesce(F.col("_in_snap"), F.lit(False))
    is_new = in_snap & ~in_dim
    changed = in_snap & in_dim & any_differs([(F.col(f"d_{c}"), F.col(f"s_{c}")) for c in spec.tracked])
    take = is_new | changed

    def pick(c: str, when: Column) -> Column:
        return F.when(when, F.col(f"s_{c}")).otherwise(F.col(f"d_{c}"))

    if spec.policy == STAMPED:
        create = pick("create_dt", is_new)
        update = F.when(is_new, F.lit(None).cast("timestamp_ntz")).otherwise(pick("update_dt", changed))
    elif spec.policy == RELOADED:
        create, update = pick("create_dt", take), pick("update_dt", take)
    else:
        create, update = pick("create_dt", is_new), pick("update_dt", take)
    return joined.select(
        F.coalesce(F.col(f"d_{spec.key}"), F.col(f"s_{spec.key}")).alias(spec.key),
        *[pick(c, take).alias(c) for c in spec.tracked],
        create.alias("create_dt"), update.alias("update_dt"))


def mark_events(spec: Dimension, staged: DataFrame, version: str) -> DataFrame:
    """Flag each appearance of a key: first appearance, and event (first or a tracked change).

    ``staged`` holds one row per key and ``version`` (snapshot date). A key
    appears at most once per snapshot, so each window group is bounded by
    the number of snapshots.
    """
    w = Window.partitionBy(spec.key).orderBy(version)
    first = F.lag(version).over(w).isNull()
    diff = any_differs([(F.col(c), F.lag(c).over(w)) for c in spec.tracked])
    return staged.select(*spec.columns, version, first.alias("_first"), (first | diff).alias("_event"))


def replay(spec: Dimension, staged: DataFrame, version: str = "version_dt") -> DataFrame:
    """The dimension after applying every snapshot of ``staged`` in ``version`` order.

    Equal to folding :func:`merge` over the snapshots, starting empty: the
    tracked values are those of the last appearance, and audit values come
    from the first appearance or the last change per the policy.
    """
    marked = mark_events(spec, staged, version)
    agg = marked.groupBy(spec.key).agg(
        F.max(F.struct(version, *spec.tracked)).alias("_last"),
        F.min(F.struct(version, "create_dt")).alias("_head"),
        F.max(F.when(F.col("_event"), F.struct(version, "create_dt", "update_dt"))).alias("_ev"),
        F.max(F.when(F.col("_event") & ~F.col("_first"), F.struct(version, "update_dt"))).alias("_chg"))
    if spec.policy == STAMPED:
        create, update = F.col("_head.create_dt"), F.col("_chg.update_dt")
    elif spec.policy == RELOADED:
        create, update = F.col("_ev.create_dt"), F.col("_ev.update_dt")
    else:
        create, update = F.col("_head.create_dt"), F.col("_ev.update_dt")
    return agg.select(spec.key, *[F.col(f"_last.{c}").alias(c) for c in spec.tracked],
                      create.alias("create_dt"), update.alias("update_dt"))


def versions(spec: Dimension, staged: DataFrame, version: str = "version_dt") -> DataFrame:
    """Tracked state of each key over time: ``valid_from`` (inclusive) to ``valid_until`` (exclusive, NULL open).

    Only appearances that insert or change a key start a new version, so a
    key has at most one version per snapshot.
    """
    marked = mark_events(spec, staged, version).where(F.col("_event"))
    w = Window.partitionBy(spec.key).orderBy(version)
    return marked.select(spec.key, *spec.tracked, F.col(version).alias("valid_from"),
                         F.lead(version).over(w).alias("valid_until"))


def states(spec: Dimension, base: DataFrame, staged: DataFrame, version: str = "version_dt") -> DataFrame:
    """Every state that the dimension's rows take while a series of snapshots is applied to ``base``.

    Columns are those of the dimension, with ``valid_from`` (the snapshot that brought the state; ``BEFORE`` for rows
    of ``base``) and ``valid_until`` (the snapshot that replaced it, NULL for the last state). The rows valid on a
    day equal :func:`merge` folded over the snapshots up to it. Each window holds a key's few appearances.
    """
    rows = base.select(*spec.columns, F.lit(BEFORE).alias("valid_from")).unionByName(
        staged.select(*spec.columns, F.col(version).alias("valid_from")))
    w = Window.partitionBy(spec.key).orderBy("valid_from")
    first = F.lag("valid_from").over(w).isNull()
    event = first | any_differs([(F.col(c), F.lag(c).over(w)) for c in spec.tracked])
    create = F.col("create_dt") if spec.policy == RELOADED else F.first("create_dt").over(w)
    update = F.col("update_dt")
    if spec.policy == STAMPED:
        update = F.when(first & (F.col("valid_from") > F.lit(BEFORE)), F.lit(None)).otherwise(update)
    marked = rows.select(spec.key, *spec.tracked, create.alias("create_dt"), update.alias("update_dt"), "valid_from",
                         event.alias("_event")).where(F.col("_event"))
    return marked.drop("_event").withColumn("valid_until", F.lead("valid_from").over(w))


def presence_spans(spec: Dimension, judged: DataFrame, dates: DataFrame, version: str = "extract_dt") -> DataFrame:
    """Every version of each key with its validity, where keys may vanish from a full snapshot and come back.

    ``judged`` holds the distinct rows of each snapshot with a ``reason``: NULL, or ``conflict`` for a key whose rows
    contradict each other, which then keeps the state it had in the snapshot before. ``dates`` has a row per
    snapshot: ``version``, its position ``_at`` and the date of the next, ``_next``. Columns: key_value, valid_from,
    valid_to (exclusive, NULL while open), end_reason (``changed``, ``gone`` or NULL) and attributes as text.
    """
    clean = F.col("reason").isNull()
    values = F.when(clean, F.array(*[F.col(c).cast("string") for c in spec.tracked]))
    # a conflict may have many rows; one stands for all
    seen = (judged.where(F.col(spec.key).isNotNull() & (clean | (F.col("reason") == "conflict")))
            .groupBy(F.col(spec.key).alias("key_value"), version).agg(F.first(values, ignorenulls=True).alias("attributes"))
            .join(F.broadcast(dates), version))
    by_time = Window.partitionBy("key_value").orderBy("_at")
    # snapshots that follow each other without a gap have the same difference of positions
    stay = Window.partitionBy("key_value", "_stay").orderBy("_at")
    known = (seen.withColumn("_stay", F.col("_at") - F.row_number().over(by_time))
             .withColumn("attributes", F.last("attributes", ignorenulls=True).over(stay))
             .where(F.col("attributes").isNotNull()))
    begins = F.lag("_at").over(stay).isNull() | ~F.col("attributes").eqNullSafe(F.lag("attributes").over(stay))
    whole = Window.partitionBy("key_value", "_stay")
    starts = known.withColumn("_gone", F.max(F.struct("_at", "_next")).over(whole)["_next"]).withColumn("_begins", begins).where("_begins")
    following = F.lead(version).over(stay)
    return starts.select("key_value", F.col(version).alias("valid_from"), F.coalesce(following, F.col("_gone")).alias("valid_to"),
                         F.when(following.isNotNull(), F.lit("changed")).when(F.col("_gone").isNotNull(), F.lit("gone")).alias("end_reason"),
                         "attributes")


def change_set(spec: Dimension, dim: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Classify keys of a snapshot against a dimension: new, changed, same or gone.

    ``changed_columns`` lists the tracked columns that differ null-safely, in
    ascending name order; empty unless changed.
    """
    d = dim.select(*[F.col(c).alias(f"d_{c}") for c in [spec.key, *spec.tracked]], F.lit(True).alias("_in_dim"))
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in [spec.key, *spec.tracked]],
                        F.lit(True).alias("_in_snap"))
    joined = d.join(s, F.col(f"d_{spec.key}") == F.col(f"s_{spec.key}"), "full")
    names = sorted(spec.tracked)
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"d_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in names]))
    both = F.col("_in_dim").isNotNull() & F.col("_in_snap").isNotNull()
    status = (F.when(F.col("_in_dim").isNull(), F.lit("new"))
              .when(F.col("_in_snap").isNull(), F.lit("gone"))
              .when(F.size(diffs) > 0, F.lit("changed"))
              .otherwise(F.lit("same")))
    return joined.select(
        F.coalesce(F.col(f"d_{spec.key}"), F.col(f"s_{spec.key}")).alias(spec.key),
        status.alias("status"),
        F.when(both, diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def attribute_changes(spec: Dimension, staged: DataFrame, version: str, as_text: bool = True) -> DataFrame:
    """Every tracked attribute change of a key between consecutive appearances.

    One row per key, appearance and differing column: old and new value
    (as text; dates as ``YYYY-MM-DD``). First appearances give no row.
    """
    w = Window.partitionBy(spec.key).orderBy(version)
    text = (lambda c: c.cast("string")) if as_text else (lambda c: c)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               text(F.lag(c).over(w)).alias("old_value"),
                               text(F.col(c)).alias("new_value"),
                               (~F.col(c).eqNullSafe(F.lag(c).over(w))).alias("_diff"))
                      for c in spec.tracked])
    with_prev = staged.select(spec.key, version, F.lag(version).over(w).alias("_prev"), pairs.alias("_pairs"))
    return (with_prev.where(F.col("_prev").isNotNull())
            .select(spec.key, version, F.inline("_pairs"))
            .where(F.col("_diff")).drop("_diff"))
