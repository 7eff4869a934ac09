"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and works on everything that the
stage before it kept.  ``run`` applies them to the stored documents, writing
each stage's result before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import benchmark_leaks, line_dedup, quality, simhash, source_mix
from stagecraft.session import scratch_path
from stagecraft.tables import read_table


def unused(name: str, docs: DataFrame) -> str:
    """``name``, longer by underscores if ``docs`` has such a column."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for the documents in ``ids`` (``doc_id``); rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the documents that the base rules or the certified cutoffs reject."""
    judged = quality.judge_documents(docs, read_table(spark, base_dir, "labels"))
    return without(docs, judged.where("NOT kept"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut the lines that a document with a smaller id holds as well."""
    index = line_dedup.LineIndex.empty(spark).update(inserts=docs.select("doc_id", "text"))
    dropped = unused("n_dropped", docs)
    cleaned = line_dedup.drop_lines(docs, index.all_repeated_lines(), unused("n_lines", docs), dropped)
    if "n_chars" in docs.columns:
        length = F.when(F.col(dropped) > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of every SimHash component, keep the document with the smallest id."""
    near = simhash.near_duplicates(docs)
    return without(docs, near.where("doc_id <> component_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove the documents that hold a benchmark item."""
    return without(docs, benchmark_leaks.find_leaks(docs, read_table(spark, base_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks, numbered by ``copy`` (``copy_`` if taken)."""
    copies = (source_mix.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")))
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(unused("copy", docs)))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; results of the stages lie in the shared checkpoint folder."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
