"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the
last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.mixing import mix_sources, tempered_weights
from canvass.llm.packing import pack_documents
from canvass.llm.pii import redact
from canvass.llm.simhash import near_duplicates
from canvass.llm.toxicity import train_severity, with_severity
from canvass.session import fresh_path
from canvass.sources.tables import read_table

TOXIC_CHANCE = 0.5


def whole_rows(docs: DataFrame) -> DataFrame:
    """Every row as one column ``row``, so that columns added beside it never clash with its own."""
    return docs.select(F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not; documents without a text stay."""
    model = train_severity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return with_severity(whole_rows(docs), model, "row.text").where(F.col("toxic_chance") < TOXIC_CHANCE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest id.

    A document is known by its id and the hash of its text, so different texts stay even where ids repeat or are missing.
    """
    known = whole_rows(docs).withColumn("document", F.struct("row.doc_id", F.xxhash64("row.text")))
    first = near_duplicates(known, "document", "row.text").where("document <=> component_id").select("document").distinct()
    return known.join(first, "document", "left_semi").dropDuplicates(["document"]).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and correct the text lengths."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def in_mix_order(docs: DataFrame) -> DataFrame:
    """Sort documents so that small sources have more weight from the start; the order depends on the documents alone.

    Places are given out without the texts, which move only for the final order. Repeated rows stand side by side.
    """
    known = whole_rows(docs).withColumn("document", F.struct("row.doc_id", "row.source", F.xxhash64("row.text")))
    keys = known.select("document", "row.source").distinct()
    places = mix_sources(keys, tempered_weights(docs), "document").drop("source")
    return known.join(places, "document").orderBy(F.asc_nulls_last("slot"), "place_in_block").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents into the order of the mix."""
    return in_mix_order(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document, or the pieces of a long one, into training sequences that follow the mix.

    Files may be read in any order, so the order of the mix is made again from the documents.
    """
    return pack_documents(in_mix_order(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stage results go to a new folder under the shared one."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
