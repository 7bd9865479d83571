"""A table of every respondent's newest form, kept up to date while export files keep landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.sources.export_lines import wave_of
from canvass.streaming.ingest import ingest_export_files

ANSWERS = ["professional", "country", "education", "major", "languages", "ides", "parent_education", "salary"]


def latest_forms(loaded: DataFrame) -> DataFrame:
    """One row per respondent: the number of their forms and the newest form.

    The newest form is that of the latest survey week, whenever its file
    landed; then the latest landing time, file name and line number decide. A
    file without a week counts as oldest.
    """
    age = F.struct(wave_of(F.col("file_name")).alias("wave"), "landed_at", "file_name", "line_no")
    newest = loaded.groupBy("respondent").agg(F.count("*").alias("forms"), F.max(F.struct(age.alias("age"), *ANSWERS)).alias("form"))
    return newest.select("respondent", "forms", "form.age.wave", "form.age.file_name", "form.age.line_no", *[f"form.{name}" for name in ANSWERS])


def keep_latest_forms(spark: SparkSession, landing: str, work: str, files_per_batch: int | None = None, text: bool = False) -> DataFrame:
    """Load the files landed so far and bring the table at ``<work>/latest`` up to date; returns that table.

    Lines are loaded exactly once into ``<work>/forms``, also when a file
    lands again or a run was stopped, and the table is formed from them. So the
    order in which files land does not matter. Failing lines and lines without
    a respondent go to ``<work>/quarantine``.
    """
    loaded = ingest_export_files(
        spark, landing, f"{work}/forms", f"{work}/quarantine", f"{work}/checkpoint", files_per_batch, text, need_respondent=True)
    latest_forms(loaded).write.mode("overwrite").parquet(f"{work}/latest")
    return spark.read.parquet(f"{work}/latest")
