"""Mix sources to target weights with proportionate-fair (Pfair) scheduling in pure Spark SQL.

For a source of weight w, block k (zero-based) is released at slot floor(k / w) and due before slot
ceil((k + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any
t slots, a source has therefore had more than w * t - 1 and fewer than w * t + 1 blocks scheduled.

Sorting by deadline alone could schedule blocks of a high-weight source before their release, so
blocks are ranked by release and processed through a priority queue in batches (the `lap` column).
Each batch reconstructs its initial queue from the ranks alone, so batches run in parallel and still
match the sequential schedule.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    when,
)

from hoistway.functions.names import column
from hoistway.functions.values import is_finite
from hoistway.llm.rows import (
    content_hash,
    null_safe_group_key,
    pack_row,
    rank_by_fraction,
    seeded_uniform,
    unpack_row,
)
from hoistway.operators.ordering import number_rows
from hoistway.storage import checkpoint

_LAP_BLOCKS = 256
_BLOCKS_PER_RANGE = 10_000

# Folds over a batch's `steps`. Each step enqueues its block, then assigns slots starting at `now`
# in deadline order until at most `waiting` blocks remain in the queue.
_EARLIEST_DEADLINE_FIRST = """
    aggregate(
        steps,
        named_struct(
            'queue', cast(array() AS array<struct<deadline: bigint, source: string>>),
            'served',
            cast(array() AS array<struct<deadline: bigint, source: string, slot: bigint>>)),
        (state, step) -> transform(
            array(sort_array(concat(state.queue, array(step.due)))),
            queue -> named_struct(
                'queue', slice(queue, greatest(size(queue) - step.waiting, 0) + 1, size(queue)),
                'served', if(step.now IS NULL, state.served, concat(state.served, transform(
                    slice(queue, 1, size(queue) - step.waiting),
                    (due, i) -> named_struct(
                        'deadline', due.deadline, 'source', due.source, 'slot', step.now + i))))
            ))[0],
        state -> state.served)
"""


def mix_sources(
    df: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in a stream that interleaves the sources at their target weights.

    `weights` maps sources to relative weights, or is a DataFrame of those two columns. Each source
    is scheduled by its own weight, no matter how small. The rows of a source are shuffled by a
    seeded hash of `key` and split into blocks of `block_rows`. Adds these columns:

    - `weight`: the fraction of slots allocated to the row's source;
    - `block`, `release`, `deadline` and `slot`, where release <= slot < deadline;
    - `position`: the row's unique position in the stream;
    - `in_mix`: whether the row precedes the first slot whose source has run out of full blocks.
      These rows form the longest mixture without repeats, with contiguous positions from 0.
      Later rows are the surplus of the other sources.

    Every row is returned exactly once. If its source has no positive, finite weight, `in_mix` is
    false and the other added columns are null. Raises ValueError if the weights are so far apart
    that positions would overflow. Null is treated as a regular source. Rows with a null or
    duplicate key each get a position, ordered by content hash. Deadline ties are broken by source
    sort order. Input columns are preserved unless an added column has the same name.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be at least 1")
    packed = pack_row(
        df,
        source=null_safe_group_key(source),
        draw=seeded_uniform(seed, key),
        tie=content_hash(df),
    )
    source_stats = checkpoint(
        _clean_weights(_weight_table(df.sparkSession, weights))
        .join(packed.groupBy("source").count(), "source", "left")
        .selectExpr(
            "source", "weight", f"coalesce(count, 0) div {block_rows} AS whole_blocks"
        )
    )
    blocks = checkpoint(_blocks(_with_quotas(source_stats, block_rows)))
    # Each batch also replays up to two blocks per source, so size it to keep that from dominating.
    slots = _assign_slots(blocks, max(_LAP_BLOCKS, source_stats.count()))
    schedule = checkpoint(blocks.join(slots.hint("merge"), ["source", "deadline"]))
    cutoff_slot = schedule.filter("is_short").agg(F.min("slot")).first()[0] or 0

    ranked = rank_by_fraction(packed, ["source"], "draw", ["tie"])
    rows_with_block = ranked.withColumn("block", expr(f"rank div {block_rows}"))
    return unpack_row(
        rows_with_block.join(schedule.hint("merge"), ["source", "block"], "left"),
        weight=col("weight"),
        block=when(col("slot").isNotNull(), col("block")),
        release=col("release"),
        deadline=col("deadline"),
        slot=col("slot"),
        position=col("slot") * block_rows + col("rank") % block_rows,
        in_mix=coalesce(col("slot") < cutoff_slot, lit(False)),
    )


def capped_source_weights(
    df: DataFrame, source: str = "source", max_share: float = 0.25
) -> DataFrame:
    """Weight each source by its row count, capping the largest at `max_share` of all rows.

    The cap is never below the second-largest or the mean row count. All uncapped sources are
    exhausted at the same time, regardless of how many small ones there are. With a `max_share` of 1
    the mixture includes every row.
    """
    if not 0 < max_share <= 1:
        raise ValueError("max_share must be above 0 and at most 1")
    counts = checkpoint(df.groupBy(column(source).alias("source")).count())
    second_largest = counts.orderBy(desc("count")).limit(2).agg(F.min("count")).scalar()
    cap = counts.agg(ceil(greatest(F.sum("count") * max_share, avg("count")))).scalar()
    return counts.select(
        "source", least("count", greatest(cap, second_largest)).alias("weight")
    )


def _weight_table(spark: SparkSession, weights: Mapping | DataFrame) -> DataFrame:
    if isinstance(weights, DataFrame):
        return weights.toDF("source", "weight")
    if not weights or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative"
        )
    entries = [
        struct(
            lit(name).cast("string").alias("source"), lit(float(weight)).alias("weight")
        )
        for name, weight in weights.items()
    ]
    return spark.range(0, 1, 1, 1).select(inline(array(*entries)))


def _clean_weights(weights: DataFrame) -> DataFrame:
    return (
        weights.select(
            null_safe_group_key("source").alias("source"), col("weight").cast("double")
        )
        .filter((col("weight") > 0) & is_finite("weight"))
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )


def _with_quotas(source_stats: DataFrame, block_rows: int) -> DataFrame:
    """Add the normalized weight as `share` and as a ratio of 23-digit integers, `quota` / `total`."""
    total_weight, max_blocks_per_weight = source_stats.selectExpr(
        "sum(weight)", "max((whole_blocks + 1) / weight)"
    ).first()
    if total_weight and total_weight * max_blocks_per_weight * block_rows >= 1 << 62:
        raise ValueError(
            "The weights are so far apart that positions would not fit in 64 bits"
        )
    shift = 22 - math.floor(math.log10(total_weight or 1))
    # Shift the decimal point in the string, since float multiplication would leave 0.3 slightly low.
    parts = split(col("weight").cast("string"), "E")
    exponent = coalesce(get(parts, 1).cast("int"), lit(0)) + shift
    quota = concat_ws("E", parts[0], exponent.cast("string")).cast("decimal(24, 0)")
    quotas = source_stats.withColumns(
        {"quota": quota, "share": col("weight") / (total_weight or 1)}
    )
    return quotas.withColumn(
        "total", quotas.agg(F.sum("quota").cast("decimal(24, 0)")).scalar()
    )


def _blocks(quotas: DataFrame) -> DataFrame:
    """Generate each source's full blocks, plus a final partial or empty one flagged `is_short`."""
    n_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_block_expr = f"least(first + {_BLOCKS_PER_RANGE - 1}, whole_blocks)"
    return (
        quotas.selectExpr(
            "*", f"explode(sequence(0L, whole_blocks, {_BLOCKS_PER_RANGE})) AS first"
        )
        .repartition(n_partitions, "source", "first")
        .selectExpr("*", f"explode(sequence(first, {last_block_expr})) AS block")
        .selectExpr(
            "source",
            "block",
            "block = whole_blocks AS is_short",
            "share AS weight",
            "cast(block AS decimal(13, 0)) * total div quota AS release",
            "(cast(block + 1 AS decimal(13, 0)) * total - 1) div quota + 1 AS deadline",
        )
    )


def _assign_slots(blocks: DataFrame, batch_size: int) -> DataFrame:
    """Compute the `slot` of each block, keyed by `source` and `deadline`."""
    intervals = blocks.select("source", "release", "deadline")
    arrivals, n_blocks = number_rows(intervals, ["release", "source"], "arrival")
    batched = checkpoint(
        _with_queue_length(
            arrivals.withColumn("lap", expr(f"arrival div {batch_size}"))
        )
    )
    carryover = _carryover_blocks(batched, (n_blocks - 1) // batch_size)
    step = expr(
        "struct(arrival, struct(deadline, source) AS due, waiting, release AS now)"
    )
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        batched.unionByName(carryover, allowMissingColumns=True)
        .select("lap", step.alias("step"))
        .repartition(n_partitions, "lap")
        .groupBy("lap")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(f"inline({_EARLIEST_DEADLINE_FIRST})")
    )


def _with_queue_length(arrivals: DataFrame) -> DataFrame:
    """Add `waiting`, the queue length when the next block arrives, and the batch's `end` slot.

    The queue length does not depend on which blocks are served: it is the cumulative arrivals minus
    the non-idle slots. The unpartitioned window only processes one row per batch.
    """
    idle_slots = F.max(col("release") - col("arrival"))
    global_window = Window.orderBy("lap")
    batch_window = Window.partitionBy("lap").orderBy("arrival")
    preceding_window = global_window.rowsBetween(Window.unboundedPreceding, -1)
    batch_stats = (
        arrivals.groupBy("lap")
        .agg(F.min("release").alias("start"), idle_slots.alias("idle"))
        .select(
            "lap",
            lead("start").over(global_window).alias("end"),
            F.max("idle").over(preceding_window).alias("idle"),
        )
    )
    drained_at = col("arrival") + 1 + greatest("idle", idle_slots.over(batch_window))
    next_release = coalesce(lead("release").over(batch_window), "end", drained_at)
    queue_length = greatest(drained_at - next_release, lit(0)).cast("int")
    return (
        arrivals.join(batch_stats.hint("merge"), "lap")
        .withColumn("waiting", queue_length)
        .drop("idle")
    )


def _carryover_blocks(arrivals: DataFrame, last_batch: int) -> DataFrame:
    """Return the earlier blocks that may still be queued at the start of each batch.

    Each block carries the minimum queue length since its arrival. Replaying them reconstructs the
    batch's initial queue exactly, since the earliest deadlines are dequeued first. Block k of a
    source is due before block k + 2 is released, which limits how far it is carried over.
    """
    reverse_window = Window.partitionBy("lap").orderBy(desc("arrival"))
    source_window = Window.partitionBy("source").orderBy("arrival")
    since_arrival_window = Window.partitionBy("arrival").orderBy("passed")
    min_queue_lengths = arrivals.groupBy(col("lap").alias("passed")).agg(
        F.min("waiting").alias("shortest")
    )
    batch_min_length = expr("if(passed = lap, waiting, shortest)")
    return (
        arrivals.withColumn("waiting", F.min("waiting").over(reverse_window))
        .filter("deadline > end AND waiting > 0")
        .withColumn("until", lead("lap", 2, last_batch).over(source_window))
        .filter("until > lap")
        .withColumn("passed", explode(sequence("lap", col("until") - 1)))
        .join(min_queue_lengths.hint("merge"), "passed")
        .select(
            "source",
            "deadline",
            "arrival",
            (col("passed") + 1).alias("lap"),
            F.min(batch_min_length).over(since_arrival_window).alias("waiting"),
        )
    )
