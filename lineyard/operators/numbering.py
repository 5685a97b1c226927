"""Running totals and dense numbering without a global sort or a per-key task.

A window partitioned by the source alone would put a hot source (a third of all
rows, say) into one task. Here rows are grouped into bounded *blocks*: a block key
that never decreases along the order inside a key and caps the rows per block
(for example ``offset div 65536`` within a topic partition). Each block is summed
in its own task, the block totals (one row per 65536 rows) are prefix-summed per
key, and the starts are joined back. The big rows are shuffled once, by (key,
block). With ``levels=2`` the block totals are themselves prefix-summed in groups
of ``BLOCK_GROUP`` blocks, for keys with more than about 10^11 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks per group when the block totals are prefix-summed in turn.
BLOCK_GROUP = 4096


def _grouped(blk: list[str]) -> list[Column]:
    """Block key of the next level: the last block column divided into groups."""
    return [F.col(c) for c in blk[:-1]] + [F.floor(F.col(blk[-1]) / BLOCK_GROUP)]


def _join_blocks(rows: DataFrame, totals: DataFrame, cols: list[str]) -> DataFrame:
    """Add each block's totals to its rows; null is a block key like any other."""
    other = {c: f"_of_{c}" for c in cols}
    same = [F.col(c).eqNullSafe(F.col(o)) for c, o in other.items()]
    return rows.join(totals.withColumnsRenamed(other), same).drop(*other.values())


def blocked_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    values: dict[str, Column],
    inclusive: bool = True,
    drop_repeats_of: Sequence[str] | None = None,
    levels: int = 1,
) -> DataFrame:
    """Add per-key running sums of ``values`` in ``order``.

    ``inclusive`` sums include the row itself; exclusive ones give the total of the
    rows before it. ``drop_repeats_of`` drops rows equal to their predecessor on
    those columns first (copies of one record must then sort next to each other).
    """
    keys, order = list(keys), list(order)
    blk = [f"_blk{levels}_{i}" for i in range(len(blocks))]
    data = df.select("*", *[b.alias(n) for b, n in zip(blocks, blk)])
    in_block = Window.partitionBy(*keys, *blk).orderBy(*order)
    if drop_repeats_of:
        same = [F.lag(c).over(in_block).eqNullSafe(F.col(c)) for c in drop_repeats_of]
        repeat = same[0]
        for s in same[1:]:
            repeat = repeat & s
        data = data.withColumn("_repeat", F.coalesce(repeat, F.lit(False))) \
            .filter(~F.col("_repeat")).drop("_repeat")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = {name: f"_v_{name}" for name in values}
    local = data.select(
        "*",
        *[col.alias(vals[name]) for name, col in values.items()],
    )
    local = local.select(
        "*", *[F.sum(vals[name]).over(running).alias(f"_loc_{name}") for name in values]
    )
    totals = local.groupBy(*keys, *blk).agg(
        *[F.sum(vals[name]).alias(f"_tot_{name}") for name in values]
    )
    if levels > 1:
        starts = blocked_running_sums(
            totals, keys, blk, _grouped(blk),
            {f"_start_{name}": F.col(f"_tot_{name}") for name in values},
            inclusive=False, levels=levels - 1,
        ).drop(*[f"_tot_{name}" for name in values])
    else:
        before = Window.partitionBy(*keys).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
        starts = totals.select(
            *keys, *blk,
            *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_start_{name}")
              for name in values],
        )
    out = _join_blocks(local, starts, [*keys, *blk])
    for name in values:
        total = F.col(f"_start_{name}") + F.col(f"_loc_{name}")
        if not inclusive:
            total = total - F.col(vals[name])
        out = out.withColumn(name, total.cast("long"))
    drop = blk + list(vals.values()) + [f"_loc_{n}" for n in values] + [f"_start_{n}" for n in values]
    return out.drop(*drop)


def dense_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    out: str = "line_no",
    base: Column | None = None,
    drop_repeats_of: Sequence[str] | None = None,
) -> DataFrame:
    """Number rows 1..n per key in ``order`` (plus an optional per-row ``base``)."""
    numbered = blocked_running_sums(
        df, keys, order, blocks, {out: F.lit(1)}, inclusive=True, drop_repeats_of=drop_repeats_of
    )
    if base is not None:
        numbered = numbered.withColumn(out, (F.col(out) + base).cast("long"))
    return numbered


def blocked_running_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    value: Column,
    out: str,
    largest: bool = True,
    inclusive: bool = True,
    levels: int = 1,
) -> DataFrame:
    """Add the running max (or min) of ``value`` per key in ``order``; nulls skipped.

    Same block scheme as :func:`blocked_running_sums`: a bounded window inside each
    block, a prefix over the small table of block extremes, one join back.
    """
    keys = list(keys)
    agg = F.max if largest else F.min
    pick = F.greatest if largest else F.least
    blk = [f"_xblk{levels}_{i}" for i in range(len(blocks))]
    xv, xloc, xext, xprior = (f"_xv{levels}", f"_xloc{levels}", f"_xext{levels}", f"_xprior{levels}")
    data = df.select("*", *[b.alias(n) for b, n in zip(blocks, blk)], value.alias(xv))
    frame_end = Window.currentRow if inclusive else -1
    in_block = Window.partitionBy(*keys, *blk).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = data.withColumn(xloc, agg(xv).over(in_block))
    ext = local.groupBy(*keys, *blk).agg(agg(xv).alias(xext))
    if levels > 1:
        prior = blocked_running_extreme(
            ext, keys, blk, _grouped(blk), F.col(xext), xprior,
            largest=largest, inclusive=False, levels=levels - 1,
        ).drop(xext)
    else:
        before = Window.partitionBy(*keys).orderBy(*blk).rowsBetween(Window.unboundedPreceding, -1)
        prior = ext.select(*keys, *blk, agg(xext).over(before).alias(xprior))
    joined = _join_blocks(local, prior, [*keys, *blk])
    return joined.withColumn(out, pick(F.col(xloc), F.col(xprior))).drop(*blk, xv, xloc, xprior)
