"""Restartable load of landed export files into a parsed survey table.

Structured Streaming's file source takes the landed files oldest first and
logs which files each micro-batch holds before the batch runs. Each batch
writes its passing rows to ``<table>/load=<load>`` and its failing lines to
``<quarantine>/load=<load>``, replacing those folders; ``<load>`` names the
streaming query and the batch. A batch that is replayed after a stop holds the
same files, so it replaces its own partial output. A new checkpoint starts a new
query, also at the path of an old one, so it never replaces what that one loaded.

Rows are merged by (file_name, line_no): lines that another load has brought
already are left out. So every line is there exactly once, also after a rerun
with a new checkpoint or with other folders landing into the same table. Loads are
split by a hash of the file name, and a batch lists and reads only the parts that can hold its own files.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.sources.export_lines import check_export_lines, is_header_line
from canvass.streaming.exports import read_landing, read_or_empty

# Columns of the loaded survey table, keyed by (file_name, line_no).
TABLE_COLUMNS = [
    "file_name",
    "line_no",
    "landed_at",
    "respondent",
    "professional",
    "country",
    "education",
    "major",
    "languages",
    "ides",
    "parent_education",
    "salary",
]

TABLE_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp, respondent string, professional string, "
    "country string, education string, major string, languages string, ides string, "
    "parent_education string, salary string"
)

# How many parts each load is split into by file name.
FILE_PARTS = 64

# Lines of a batch that one task merges and writes.
LINES_PER_TASK = 50_000

QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "landed_at", "reason", "line"]


# A line's place in the export files.
KEYS = ["file_name", "line_no"]


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the streaming query that a checkpoint belongs to; Spark writes it there before the first batch."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]


def ingest_export_files(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    text: bool = False,
    need_respondent: bool = False,
) -> DataFrame:
    """Load every file landed so far; returns the loaded table (header and failing lines left out).

    With ``need_respondent=True`` lines with an empty respondent are quarantined too, as ``no_respondent``.

    With ``text=True`` the landing files are the raw CSV exports, read whole
    and split into numbered lines.
    """
    checked = check_export_lines(read_landing(spark, landing, files_per_batch, text))
    if need_respondent:
        nobody = F.when(F.col("respondent") == "", F.lit("no_respondent"))
        checked = checked.withColumn("reason", F.coalesce("reason", nobody))

    own_id = cache(lambda: query_id(spark, checkpoint))

    def save(lines: DataFrame, columns: list[str], path: str, load: str, parts: str) -> None:
        """Write the lines that no other load has brought; of the saved table only the folders of these parts are looked at."""
        saved = read_or_empty(spark, f"{path}/load=*/file_part={{{parts}}}", "file_name string, line_no bigint, load string", path)
        others = saved.where(F.col("load") != load).select(*KEYS)
        new = lines.select(*columns, "file_part").dropDuplicates(KEYS).join(others, KEYS, "left_anti")
        new.select(*columns, "file_part").write.mode("overwrite").partitionBy("file_part").parquet(f"{path}/load={load}")

    def load(batch: DataFrame, batch_id: int) -> None:
        own = f"{own_id()}-{batch_id}"
        lines = batch.withColumn("file_part", F.pmod(F.xxhash64("file_name"), F.lit(FILE_PARTS)).cast("int"))
        lines = lines.select("file_part", *dict.fromkeys(TABLE_COLUMNS + QUARANTINE_COLUMNS)).persist()
        found = lines.agg(F.collect_set("file_part").alias("parts"), F.count("*").alias("n")).first()
        parts = ",".join(map(str, found.parts))
        # Every task starts a file of its own in each part, so a small batch gets few tasks.
        batch.sparkSession.conf.set("spark.sql.shuffle.partitions", found.n // LINES_PER_TASK + 1)
        passing, failing = lines.where(F.col("reason").isNull() & ~is_header_line()), lines.where(F.col("reason").isNotNull())
        # The two tables do not depend on each other, and most of a small save is waiting for its files.
        with ThreadPoolExecutor(2) as pool:
            saves = [pool.submit(inheritable_thread_target(spark)(save), rows, columns, path, own, parts)
                     for rows, columns, path in ((passing, TABLE_COLUMNS, table), (failing, QUARANTINE_COLUMNS, quarantine))]
        for done in saves:
            done.result()
        lines.unpersist()

    query = (
        checked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_or_empty(spark, table, TABLE_SCHEMA + ", load string, file_part int").select(*TABLE_COLUMNS)
