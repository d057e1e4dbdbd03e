"""Repair milestone timestamps, such as purchase, approval, carrier handoff and delivery, using typical durations."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.columns import any_of
from martwright.functions.times import (
    floor_days,
    is_out_of_order,
    seconds_between,
    to_micros,
    to_nearest_second,
)
from martwright.operators.outliers import with_fences, within_fences
from martwright.runtime import cached

# For each stage, the stage whose negative duration triggers a rewrite of its end timestamp. An approval after the
# carrier handoff was most likely recorded late, so the second stage is first repaired by moving the end of the first.
_SUSPECT_MILESTONE_BY_STAGE = (1, 1, 2)


def stage_durations(
    df: DataFrame, stages: dict[str, tuple[str, str]], *keep_columns: str
) -> DataFrame:
    """Return one row per input row and ``stage``, given as ``{name: (start, end)}``, with its duration in ``seconds``."""
    duration_structs = [
        F.struct(
            F.lit(name).alias("stage"), seconds_between(start, end).alias("seconds")
        )
        for name, (start, end) in stages.items()
    ]
    return df.select(*keep_columns, F.inline(F.array(*duration_structs)))


def duration_statistics(durations: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles and fences of ``micros`` in whole days, and the count and sum of its inliers.

    Durations are aggregated to one row per day before the shuffle, so the window typically sees a few hundred rows
    per group regardless of input size; four-digit years cap this at 7.3 million.
    """
    per_day = (
        durations.groupBy(*by, floor_days("micros").alias("days"))
        .agg(
            F.count("micros").alias("n"),
            F.sum(F.col("micros").cast("decimal(28, 0)")).alias("micros"),
        )
        .filter(F.col("n") > 0)
    )
    quartiles = F.expr("percentile(days, array(0.25, 0.75), n)").over(
        Window.partitionBy(*by)
    )
    quartiles_df = per_day.withColumn("quartiles", quartiles).selectExpr(
        "*", "quartiles[0] AS q1", "quartiles[1] AS q3"
    )
    is_inlier = within_fences("days")
    return (
        with_fences(quartiles_df)
        .groupBy(*by, "q1", "q3", "lower_fence", "upper_fence")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_inlier, F.col("n"))).alias("n_usual"),
            F.sum(F.when(is_inlier, F.col("micros"))).alias("usual_micros"),
        )
    )


def trimmed_mean_micros(df: DataFrame, start: str, end: str) -> int | None:
    """Return the mean of ``end - start`` excluding outliers, in whole microseconds, or None if no row has both."""
    durations = df.select(
        F.lit(end).alias("stage"), (F.col(end) - F.col(start)).alias("micros")
    )
    stats = duration_statistics(durations, ["stage"]).collect()
    return round(Fraction(stats[0].usual_micros) / stats[0].n_usual) if stats else None


def repair_timeline(
    df: DataFrame, milestones: Sequence[str], complete_if: Column
) -> DataFrame:
    """Correct out-of-order values and impute missing ones in the last three of four timestamps.

    A suspect milestone is replaced by the previous one plus the typical duration of its stage. Stages are measured
    and repaired sequentially, so each uses the earlier corrections. Rows matching ``complete_if`` then have their
    missing milestones imputed the same way. Imputation ignores later milestones, so it can leave a row out of order.
    """
    durations = _compute_typical_durations(
        df.select(*[to_micros(name).alias(name) for name in milestones]), milestones
    )

    # Converting and rounding timestamps is expensive, so populate the temporary columns only for rows needing repair.
    needs_imputation = complete_if & any_of(F.isnull(name) for name in milestones[1:])
    temp_columns = [f"_{name}" for name in milestones]
    pairs = list(zip(milestones, temp_columns, strict=True))
    repaired = df.withColumn(
        "_changes", is_out_of_order(milestones[1:]) | needs_imputation
    )
    repaired = repaired.withColumns(
        {temp: F.when(F.col("_changes"), to_micros(name)) for name, temp in pairs}
    )
    for stage, duration in enumerate(durations):
        repaired = _repair_stage(repaired, temp_columns, stage, duration)
    for (start, end), duration in zip(pairwise(temp_columns), durations, strict=True):
        repaired = repaired.withColumn(
            end, F.coalesce(end, F.when(complete_if, F.col(start) + duration))
        )
    updates = {
        name: F.when(F.col("_changes"), to_nearest_second(temp)).otherwise(F.col(name))
        for name, temp in pairs
    }
    return repaired.withColumns(updates).select(*df.columns)


def _compute_typical_durations(
    timestamps: DataFrame, milestones: Sequence[str]
) -> list[Column]:
    """Compute each stage's trimmed mean duration. Each stage takes one pass, so the four parsed columns are cached."""
    durations = []
    with cached(timestamps) as repaired:
        for stage, (start, end) in enumerate(pairwise(milestones)):
            durations.append(
                F.lit(trimmed_mean_micros(repaired, start, end)).cast("bigint")
            )
            repaired = _repair_stage(repaired, milestones, stage, durations[stage])
    return durations


def _repair_stage(
    df: DataFrame, milestones: Sequence[str], stage: int, duration: Column
) -> DataFrame:
    stages = list(pairwise(milestones))
    start, end = stages[stage]
    earlier, later = stages[_SUSPECT_MILESTONE_BY_STAGE[stage]]
    return df.withColumn(
        end,
        F.when(F.col(later) < F.col(earlier), F.col(start) + duration).otherwise(
            F.col(end)
        ),
    )
