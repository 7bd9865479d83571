"""The jobs of this package: each reads its tables and runs one operator over all rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.alignment import align_tokens, link_counts, saved_alignment, with_link_scores
from canvass.llm.decontamination import find_benchmark_passages
from canvass.llm.licenses import scan_licenses
from canvass.llm.mixing import mix_sources, tempered_weights
from canvass.llm.neighbours import nearest_neighbours
from canvass.llm.packing import pack_documents
from canvass.llm.pii import KINDS, personal_data, spans_text
from canvass.llm.quality import judge_quality
from canvass.llm.sharding import with_shard
from canvass.llm.simhash import near_duplicates
from canvass.llm.toxicity import train_severity, with_severity
from canvass.llm.whitening import fit_whitening, identity_error, with_whitened
from canvass.sources.tables import read_table

TOKENIZER_DIR_KEY = "TOKENIZER_DIR"
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that gives small sources more weight."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, out of 256."""
    return with_shard(read_table(spark, tables_dir, "documents").select("doc_id", "source"), SHARDS)


def run_find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds and where."""
    found = personal_data(read_table(spark, tables_dir, "documents"))

    def number(spans: str, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[number("base", kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("base")).cast("long").alias("n_learnt"),
    )


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def run_grade_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, from a model trained on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_severity(docs, read_table(spark, tables_dir, "labels"))
    return with_severity(docs, model).select("doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= 0.5).alias("toxic"))


def run_search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def run_scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def run_align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers, in the folder that TOKENIZER_DIR names, match in every document."""
    folder = os.environ[TOKENIZER_DIR_KEY]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    saved = saved_alignment(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest, "links"))
    return with_link_scores(saved, link_counts(saved))


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest principal components, scaled to unit variance."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    whitened = with_whitened(vectors, model)
    error = identity_error(whitened, len(model.values))
    each = whitened.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(list(model.explained)).cast("array<double>"), F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def run_find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
