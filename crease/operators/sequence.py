"""Ordered scans per key that stay parallel when one key is huge.

A window partitioned by a key sends all of that key's rows to one task. A
batsman who plays every match, or a team over many seasons, would make that
task as large as the data. These operators split each key's sequence into
chunks (for example one match day), work inside each (key, chunk) in
parallel, and carry what crosses chunk borders through a small per-key table
of chunk summaries, one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    df: DataFrame,
    key: list[str],
    chunk: str | list[str],
    order: list[str],
    values: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``key``.

    Rows are ordered by (``chunk``, *``order``); the order must be total
    within a key. Each output column ``name`` is the running sum of its
    expression. Equivalent to ``sum(v) over (partition by key order by chunk,
    order rows unbounded preceding)`` without putting a key in one task.
    """
    chunks = [chunk] if isinstance(chunk, str) else list(chunk)
    staged = df.select("*", *[v.alias(f"_val_{n}") for n, v in values.items()])
    # One pass over each (key, chunk): the running sums and the chunk totals.
    local_w = Window.partitionBy(*key, *chunks).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    whole_w = Window.partitionBy(*key, *chunks)
    local = staged.select(
        "*",
        *[F.sum(f"_val_{n}").over(local_w).alias(f"_loc_{n}") for n in values],
        *[F.sum(f"_val_{n}").over(whole_w).alias(f"_tot_{n}") for n in values],
    )
    # Already partitioned by (key, chunk): this aggregate adds no shuffle.
    totals = local.groupBy(*key, *chunks).agg(*[F.max(f"_tot_{n}").alias(f"_tot_{n}") for n in values])
    chunk_w = Window.partitionBy(*key).orderBy(*chunks).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key, *chunks, *[F.coalesce(F.sum(f"_tot_{n}").over(chunk_w), F.lit(0)).alias(f"_off_{n}") for n in values]
    )
    joined = local.join(offsets, [*key, *chunks])
    out = joined.select(*df.columns, *[(F.col(f"_loc_{n}") + F.col(f"_off_{n}")).alias(n) for n in values])
    return out


def trailing_mean(
    df: DataFrame,
    key: list[str],
    chunk: str,
    order: list[str],
    value: str,
    width: int,
    out: str,
) -> DataFrame:
    """Add the mean of ``value`` over each row and up to ``width - 1`` earlier rows of its key.

    Inside a chunk a bounded window does the work. Rows near the start of a
    chunk also need the last rows of earlier chunks: each chunk publishes its
    last ``width - 1`` values, and each chunk collects those of its
    ``width - 1`` predecessors (each chunk holds at least one row, so that is
    enough), keeping the most recent ``width - 1``.
    """
    tail = width - 1
    pos_w = Window.partitionBy(*key, chunk).orderBy(*order)
    rev_w = Window.partitionBy(*key, chunk).orderBy(*[F.col(c).desc() for c in order])
    inside_w = pos_w.rowsBetween(-tail, 0)
    # Same partitioning for every window here, so one shuffle serves them all.
    ordered = (
        df.withColumn("_in_sum", F.sum(value).over(inside_w))
        .withColumn("_in_cnt", F.count(F.lit(1)).over(inside_w))
        .withColumn("_rpos", F.row_number().over(rev_w))
    )

    # The last ``tail`` values of every chunk, newest first.
    tails = (
        ordered.where(F.col("_rpos") <= tail)
        .groupBy(*key, chunk)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_rpos").alias("r"), F.col(value).alias("v")))).alias("_tail"))
    )
    # Chunks in order per key; each gathers the tails of its predecessors.
    prev_w = Window.partitionBy(*key).orderBy(chunk).rowsBetween(-tail, -1)
    carried = tails.select(
        *key,
        chunk,
        F.reverse(F.collect_list(F.transform("_tail", lambda s: s["v"])).over(prev_w)).alias("_prev"),
    ).select(*key, chunk, F.slice(F.flatten("_prev"), 1, tail).alias("_carry"))

    joined = ordered.join(carried, [*key, chunk], "left")
    if tail == 0:
        return joined.select(*df.columns, (F.col("_in_sum") / F.col("_in_cnt")).cast("double").alias(out))
    need = F.lit(width) - F.col("_in_cnt")
    from_carry = F.slice(F.coalesce(F.col("_carry"), F.array().cast("array<long>")), 1, F.greatest(need, F.lit(0)))
    carry_sum = F.aggregate(from_carry, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    carry_cnt = F.size(from_carry)
    mean = (F.col("_in_sum") + carry_sum) / (F.col("_in_cnt") + carry_cnt)
    return joined.select(*df.columns, mean.cast("double").alias(out))


def last_before(df: DataFrame, key: list[str], chunk: str, order: list[str], values: list[str]) -> DataFrame:
    """Replace each of ``values`` by the latest non-null one in the rows before, per ``key``.

    An as-of lookup: rows that ask have nulls in ``values``, rows that answer
    do not. Rows are ordered by (``chunk``, *``order``); what a chunk does not
    find in itself comes from the last values of earlier chunks. Rows with a
    null key or chunk only see each other.
    """
    w = Window.partitionBy(*key, chunk).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = df.select(
        "*",
        *[F.last(v, ignorenulls=True).over(before).alias(f"_in_{v}") for v in values],
        *[F.last(v, ignorenulls=True).over(whole).alias(f"_end_{v}") for v in values],
    )
    ends = local.groupBy(*key, chunk).agg(*[F.first(f"_end_{v}").alias(f"_end_{v}") for v in values])
    earlier = Window.partitionBy(*key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*key, chunk, *[F.last(f"_end_{v}", ignorenulls=True).over(earlier).alias(f"_carry_{v}") for v in values])
    found = {v: F.coalesce(f"_in_{v}", f"_carry_{v}").alias(v) for v in values}
    return local.join(carried, [*key, chunk], "left").select(*[found.get(c, c) for c in df.columns])


def count_changes(
    df: DataFrame,
    key: list[str],
    chunks: list[str],
    order: list[str],
    value: str,
) -> DataFrame:
    """Per key: rows, times ``value`` differs from the previous row's, and the first and last value.

    Rows are ordered by (*``chunks``, *``order``); chunk columns must be
    non-null. Changes inside a chunk come from a lag within the chunk; a
    change across a border compares a chunk's first value with the previous
    chunk's last, over one summary row per chunk.
    """
    w = Window.partitionBy(*key, *chunks).orderBy(*order)
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = df.select(
        *key,
        *chunks,
        F.col(value).alias("_v"),
        (F.row_number().over(w) == 1).alias("_first"),
        F.last(value).over(full).alias("_last_v"),
        F.coalesce(F.col(value) != F.lag(value).over(w), F.lit(False)).alias("_changed"),
    )
    summary = marked.groupBy(*key, *chunks).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_changed").alias("_inner"),
        F.max(F.when(F.col("_first"), F.col("_v"))).alias("_first_v"),
        F.max("_last_v").alias("_last_v"),
    )
    cw = Window.partitionBy(*key).orderBy(*chunks)
    prev_last = F.lag("_last_v").over(cw)
    bordered = summary.select(
        "*",
        F.when(prev_last.isNotNull() & (prev_last != F.col("_first_v")), 1).otherwise(0).alias("_border"),
        (F.row_number().over(cw) == 1).alias("_is_first_chunk"),
        (F.row_number().over(cw.orderBy(*[F.col(c).desc() for c in chunks])) == 1).alias("_is_last_chunk"),
    )
    return bordered.groupBy(*key).agg(
        F.sum("_rows").alias("rows"),
        (F.sum("_inner") + F.sum("_border")).alias("changes"),
        F.max(F.when(F.col("_is_first_chunk"), F.col("_first_v"))).alias("first_value"),
        F.max(F.when(F.col("_is_last_chunk"), F.col("_last_v"))).alias("last_value"),
    )
