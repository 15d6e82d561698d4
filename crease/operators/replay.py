"""Replaying an ordered event table through a small piece of state.

Some results depend on every earlier event in order (a rating updated after
each match), so no grouping key splits the work. The events are
range-partitioned in order and written to the checkpoint folder; then each
partition, in order, is replayed by one task that starts from the state the
previous partition left. Only the state, a few numbers per entity, passes
between steps; the events themselves never reach the driver, and no task
holds more than one partition.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from crease.session import checkpoint_root

ROWS_PER_STEP = 2_000_000


def replay_in_order(
    events: DataFrame,
    order: list[str],
    step: Callable[[dict, pd.DataFrame], dict],
    state_schema: str,
    state_rows: Callable[[dict], list[tuple]],
    rows_per_step: int = ROWS_PER_STEP,
) -> DataFrame:
    """Fold ``step`` over ``events`` sorted by ``order``; return the final state as rows.

    ``step(state, batch)`` applies one ordered batch of events to the state
    (a dict) and returns it; ``state_rows`` turns the state into rows of
    ``state_schema``.
    """
    spark: SparkSession = events.sparkSession
    total = events.count()
    parts = max(1, math.ceil(total / rows_per_step))
    folder = f"{checkpoint_root(spark).rstrip('/')}/crease-replay-{uuid.uuid4().hex}"
    events.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(folder)
    # Part files are numbered in range order; Spark lists them on any file system.
    files = sorted(spark.read.parquet(folder).inputFiles(), key=lambda f: f.rsplit("/", 1)[-1])
    state: dict = {}
    for path in files:
        carried = state

        def run(batches: Iterator[pd.DataFrame], carried=carried) -> Iterator[pd.DataFrame]:
            current = {k: list(v) for k, v in carried.items()}
            for batch in batches:
                current = step(current, batch.sort_values(order, kind="stable"))
            yield pd.DataFrame(
                [(k, *v) for k, v in current.items()], columns=["key", "a", "b"]
            )

        out = spark.read.parquet(path).coalesce(1).mapInPandas(run, "key string, a double, b long")
        state = {r["key"]: [r["a"], r["b"]] for r in out.collect()}
    return spark.createDataFrame(state_rows(state), state_schema)
