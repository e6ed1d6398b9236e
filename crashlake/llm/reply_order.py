"""Depth-first ordering of reply trees of any size and depth, without collecting a tree into a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    shiftright,
    struct,
    when,
)

from crashlake.operators.lookup import skew_aware_join, lookup_join
from crashlake.operators.ordered import lead, max_before, lag, scan_groups
from crashlake.scratch import pin, unpin

# The Euler tour enters run r at step 2r and exits it at step 2r + 1. It ends on exiting the root run.
_LAST_STEP = 3


def with_reply_position(messages: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` in depth-first preorder, visiting each message's replies earliest first.

    ``messages`` has ``conv_id``, a consecutive chronological ``number`` starting at 1, and ``parent``, the
    number of an earlier message. ``parent`` is null only for the first message.

    A *run* is a chain of messages that each reply to the previous one, and is ordered as a single node.
    Runs are positioned by list ranking an Euler tour of their tree (Tarjan and Vishkin, 1985).
    """
    run_start = when(~col("parent").eqNullSafe(col("number") - 1), col("number"))
    with_runs = scan_groups(
        messages, ["conv_id"], ["number"], run=max_before(run_start)
    )
    with_runs = pin(with_runs.withColumn("run", coalesce(run_start, "run")))
    offsets = _compute_run_offsets(
        with_runs.select("conv_id", "number", "parent", "run")
    )
    with_offsets = skew_aware_join(
        with_runs, (offsets, ["conv_id", "run"]), spread_by="number"
    )
    return with_offsets.select(
        *messages.columns,
        (col("offset") + col("number") - col("run")).alias("position")
    )


def _entry_step_id(run_col: str) -> Column:
    return 2 * col(run_col)


def _exit_step_id(run_col: str) -> Column:
    return 2 * col(run_col) + 1


def _compute_run_offsets(messages: DataFrame) -> DataFrame:
    """Count the messages that precede each run in depth-first order."""
    by_run = messages.groupBy("conv_id", "run")
    runs = by_run.agg(
        count("*").alias("length"), min_by("parent", "number").alias("parent")
    )
    parent_runs = messages.select(
        "conv_id", col("number").alias("parent"), col("run").alias("trunk")
    )
    runs = skew_aware_join(
        pin(runs), (parent_runs, ["conv_id", "parent"]), spread_by="run", how="left"
    )
    # When backtracking through a run, the tour visits the child runs of later messages first.
    sibling_order = [-col("parent"), col("run")]
    runs = scan_groups(
        runs, ["conv_id", "trunk"], sibling_order, elder=lag("run"), younger=lead("run")
    )

    def build_step(step_id: Column, predecessor: Column, length: Column) -> Column:
        return struct(
            step_id.alias("step"),
            predecessor.alias("before"),
            length.cast("bigint").alias("length"),
        )

    entry = build_step(
        _entry_step_id("run"),
        coalesce(_exit_step_id("elder"), _entry_step_id("trunk")),
        col("length"),
    )
    run_exit = build_step(_exit_step_id("run"), _entry_step_id("run"), lit(0))
    parent_exit = build_step(
        when(isnull("younger"), _exit_step_id("trunk")), _exit_step_id("run"), lit(0)
    )
    candidates = runs.select(
        "conv_id", inline(array(entry, run_exit, parent_exit))
    ).filter(col("step") != _LAST_STEP)
    # A run with children exits after its last child. That child's id is greater than the run's, so max selects it.
    steps = candidates.groupBy("conv_id", "step").agg(
        F.max("before").alias("before"), F.max("length").alias("length")
    )
    entries = _compute_prefix_sums(steps.withColumn("total", col("length"))).filter(
        col("length") > 0
    )
    offset = col("total") - col("length")
    return entries.select(
        "conv_id", shiftright("step", 1).alias("run"), offset.alias("offset")
    )


def _compute_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute inclusive prefix sums of ``total`` by pointer jumping. Each pass doubles the distance covered."""
    tour = pin(steps)
    while not tour.filter(isnotnull("before")).isEmpty():
        predecessors = tour.select("conv_id", "step", "before", "total").toDF(
            "conv_id", "before", "further", "more"
        )
        updates = {"before": col("further"), "total": col("total") + col("more")}
        active_steps = lookup_join(
            tour.filter(isnotnull("before")), predecessors, ["conv_id", "before"]
        ).withColumns(updates)
        previous_tour = tour
        tour = pin(
            tour.filter(isnull("before")).unionByName(active_steps.select(tour.columns))
        )
        unpin(previous_tour)
    return tour
