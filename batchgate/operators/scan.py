"""Running aggregates per lot in message order, safe for hot lots.

Many answers need a lot's state *after each message*: results received so
far, the latest result per check, the latest status, reports emitted so far.
A window partitioned by lot gives them, but sends each lot to one task, which
breaks down when one lot (a calibration lot, a placeholder key like ``TEST``)
holds a large share of all messages.

`running_fold` takes one or more `Step`s and computes

* most lots with one window per step over a single shuffle by lot;
* hot lots as a segmented prefix scan.  Their messages are written to the
  shared folder once, cut into pieces of about `rows_per_piece` messages in
  message order.  Per step, a grouped aggregate gives each piece's totals and
  last values, a window over these few rows turns them into what each piece
  starts from, and a window per piece adds the messages up.

Every task therefore handles at most one piece of a hot lot, and the presence
of a hot lot changes nothing for the others.

`find_hot_keys` finds lots above `rows_per_piece` messages with a partially
aggregated count and cuts them at quantiles of the message order, taken from a
sample of about `SAMPLES` messages a piece.  The order goes down to the
offset, so a burst within one millisecond is cut as well.  Where the cuts fall
decides how even the pieces are, never what the fold returns.  There are at
most total_rows / rows_per_piece hot lots; their table is broadcast below
`max_hot_keys` rows and joined by shuffle above.

Aggregates are running sums or "last non-null value" in the order
(created_at, topic, partition_id, log_offset), inclusive of the current row
(`lasts`) or excluding it (`prev_lasts`).  With `descending=True` a step runs
from the newest message backwards, so `prev_lasts` gives the nearest
*following* value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.conf import HOT_KEY_ROWS, MAX_BROADCAST_HOT_KEYS, ORDER_COLUMNS
from batchgate.functions.order import order_key
from batchgate.session import stored

PIECE = "_piece"
#: Sampled messages for each piece of a hot lot; sizes then vary by about a sixth.
SAMPLES = 32
#: A lot is cut into fewer than 2 ** CUT_BITS pieces.
CUT_BITS = 20


@dataclass
class Step:
    """Running values to add; `finish` derives further columns from them before the next step.

    `ends` names a column that is true on the last message of each key.
    """

    sums: dict[str, Column] = field(default_factory=dict)
    lasts: dict[str, Column] = field(default_factory=dict)
    prev_lasts: dict[str, Column] = field(default_factory=dict)
    descending: bool = False
    ends: str | None = None
    finish: Callable[[DataFrame], DataFrame] = lambda df: df


@dataclass
class HotKeys:
    """Hot keys with the places in message order where they are cut; `table` is None when there are none."""

    table: DataFrame | None = None
    key: str = "key"


NO_HOT_KEYS = HotKeys()


def find_hot_keys(messages: DataFrame, key: str = "key", rows_per_piece: int = HOT_KEY_ROWS,
                  max_hot_keys: int = MAX_BROADCAST_HOT_KEYS) -> HotKeys:
    """Find the keys with more than `rows_per_piece` of `messages` (any superset of
    what will be folded, such as the raw non-null envelope) and cut them."""
    messages = messages.select(key, *ORDER_COLUMNS)
    hot = stored(messages.groupBy(key).count().where(F.col("count") > rows_per_piece), "hot-keys")
    n_hot = hot.limit(max_hot_keys + 1).count()
    if n_hot == 0:
        return HotKeys(None, key)

    def sized(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if n_hot <= max_hot_keys else table

    one_in = max(1, rows_per_piece // SAMPLES)
    sampled = messages.where(F.pmod(F.xxhash64("topic", "partition_id", "log_offset"), F.lit(one_in)) == 0)
    ordered = F.array_sort(F.collect_set(order_key()))
    every = rows_per_piece // one_in
    cuts = F.filter(ordered, lambda _, i: (i > 0) & (i % every == 0))
    cut = sampled.join(sized(hot.select(key)), key, "left_semi").groupBy(key).agg(cuts.alias("_cuts"))
    # A hot key of copies of a few messages may have no sample; it stays whole.
    whole = F.coalesce("_cuts", F.array().cast(cut.schema["_cuts"].dataType))
    return HotKeys(sized(stored(hot.select(key).join(cut, key, "left").withColumn("_cuts", whole), "hot-keys")), key)


def _piece() -> Column:
    """How many cuts come before or at a message, by binary search."""
    powers = F.array(*(F.lit(1 << b) for b in reversed(range(CUT_BITS))))
    here = order_key()
    return F.aggregate(powers, F.lit(0), lambda at, power: F.when(F.get("_cuts", at + power - 1) <= here, at + power)
                       .otherwise(at))


def _order(step: Step, *columns: str) -> list[Column]:
    return [F.col(c).desc() if step.descending else F.col(c) for c in columns]


def _windows(df: DataFrame, step: Step, by: list[str]) -> dict[str, Column]:
    w = Window.partitionBy(*by).orderBy(*_order(step, *ORDER_COLUMNS))
    ends = {step.ends: F.lead(F.lit(True)).over(w).isNull()} if step.ends else {}
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return (ends | {n: F.coalesce(F.sum(e).over(so_far), F.lit(0)) for n, e in step.sums.items()}
            | {n: F.last(e, ignorenulls=True).over(so_far) for n, e in step.lasts.items()}
            | {n: F.last(e, ignorenulls=True).over(before) for n, e in step.prev_lasts.items()})


def _fold_piece_by_piece(df: DataFrame, key: str, step: Step) -> DataFrame:
    by = [key, PIECE]
    last = step.lasts | step.prev_lasts
    pick = F.min_by if step.descending else F.max_by
    totals = df.groupBy(*by).agg(
        *(F.sum(e).alias(n) for n, e in step.sums.items()),
        *(pick(e, F.when(e.isNotNull(), order_key())).alias(n) for n, e in last.items()))
    earlier = (Window.partitionBy(key).orderBy(*_order(step, PIECE))
               .rowsBetween(Window.unboundedPreceding, -1))
    final = F.lead(PIECE).over(Window.partitionBy(key).orderBy(*_order(step, PIECE))).isNull()
    start = totals.select(*by, final.alias("_final"), *(F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_start_{n}") for n in step.sums),
                          *(F.last(n, ignorenulls=True).over(earlier).alias(f"_start_{n}") for n in last))
    joined = df.join(start, by)
    within = _windows(joined, step, by)
    whole = ({n: within[n] + F.col(f"_start_{n}") for n in step.sums}
             | {n: F.coalesce(within[n], F.col(f"_start_{n}")) for n in last}
             | ({step.ends: within[step.ends] & F.col("_final")} if step.ends else {}))
    return joined.withColumns(whole).drop("_final", *(f"_start_{n}" for n in whole))


def running_fold(df: DataFrame, hot: HotKeys, *steps: Step) -> DataFrame:
    """Add the running values of every step per key, in message order (see module doc)."""
    rest = df if hot.table is None else df.join(hot.table.select(hot.key), hot.key, "left_anti")
    for step in steps:
        rest = step.finish(rest.withColumns(_windows(rest, step, [hot.key])))
    if hot.table is None:
        return rest
    pieces = df.join(hot.table, hot.key).withColumn(PIECE, _piece()).drop("_cuts")
    for step in steps:
        pieces = step.finish(_fold_piece_by_piece(stored(pieces, "hot-lots"), hot.key, step))
    return rest.unionByName(pieces.drop(PIECE))
