"""How saved figures change from one run of an analysis to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.plans.saved import latest_per_label


def result_changes(results: DataFrame) -> DataFrame:
    """Every label's measure beside that of the latest earlier run of the same analysis that has the label.

    ``results`` holds saved lines as (line_id, run_name, label, measure). Runs whose name is equal up to the first slash repeat one
    analysis, in the order of their last lines. ``change`` is the relative change, null when the earlier measure is zero.
    A label's first run gives no row.
    """
    runs = results.groupBy("run_name").agg(F.max("line_id").alias("place"))
    measures = latest_per_label(results).join(runs, "run_name").withColumn("analysis", F.substring_index("run_name", "/", 1))
    before = Window.partitionBy("analysis", "label").orderBy("place")
    paired = measures.select(
        "run_name", "label", "measure", F.lag("run_name").over(before).alias("previous_run"), F.lag("measure").over(before).alias("previous_measure"))
    return paired.where("previous_run is not null").withColumn("change", F.try_divide("measure", "previous_measure") - 1)
