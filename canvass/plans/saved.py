"""Re-ranking saved results of earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.numbers import format_value
from canvass.operators.order import with_distributed_place_in_group


def latest_per_label(results: DataFrame) -> DataFrame:
    """One row per (run, label): the measure of the label's last written line (largest line_id)."""
    return results.groupBy("run_name", "label").agg(F.max_by("measure", "line_id").alias("measure"))


def rank_saved_results(results: DataFrame) -> DataFrame:
    """Re-rank every run's labels by measure, highest first, ties by label; not-a-number last.

    Labels are compared and returned exactly as saved. Lines are first
    reduced to one row per (run, label) with partial aggregation; the places
    are then numbered over range-sorted partitions, so even a run holding a
    large share of all labels is ranked by many tasks.
    """
    order = [F.isnan("measure").asc(), F.desc("measure"), F.asc("label")]
    ranked = with_distributed_place_in_group(latest_per_label(results), "run_name", order)
    return ranked.select("run_name", "label", "measure", F.col("place").cast("int").alias("place"))


def ranked_run_lines(ranked: DataFrame) -> DataFrame:
    """Each run's ranking as ``label<TAB>measure`` text lines, sorted by run and place.

    The run name is split at its first slash into kind and run (``country_avg`` and
    ``p000-run-0000``) so a partitioned text write gives one folder per run.
    """
    line = F.concat(F.col("label"), F.lit("\t"), format_value(F.col("measure")))
    return ranked.select(
        F.substring_index("run_name", "/", 1).alias("kind"),
        F.regexp_replace("run_name", "^[^/]*/", "").alias("run"),
        "place",
        line.alias("value"),
    )
