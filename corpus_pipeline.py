"""Turns raw documents into a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
the last one returns the stretches of text that the mix takes from them.
Between stages the documents are written as Parquet and read again, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import ROW_KEY, read_table, with_row_key
from tillflow.llm.decontaminate import find_benchmark_text, judged
from tillflow.llm.language import fit_languages, identify_languages
from tillflow.llm.line_dedup import remove_shared_lines
from tillflow.llm.mixing import mixed_texts
from tillflow.llm.simhash import drop_near_copies
from tillflow.session import scratch_path


def without_rows(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row key is not among the rejected ones."""
    found = rejected.select(F.col(ROW_KEY).alias("rejected_key"))
    return keyed.join(found, F.col(ROW_KEY).eqNullSafe(F.col("rejected_key")), "left_anti").drop(ROW_KEY)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is not clear."""
    keyed = with_row_key(docs)
    return without_rows(keyed, identify_languages(keyed, fit_languages(docs), id_col=ROW_KEY).where("rejected"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove the lines that many sources share; every document stays."""
    return remove_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    keyed = with_row_key(docs)
    return without_rows(keyed, judged(find_benchmark_text(keyed, read_table(spark, folder, "benchmark"), id_col=ROW_KEY)).where("contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: one row per slot and document with the text taken there; ``slot`` gives the order."""
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language", known_language),
    ("shared lines", without_boilerplate),
    ("near-copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of a folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
