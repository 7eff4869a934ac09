"""The corpus operators applied to the stored tables, each over all rows and whole texts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm import (benchmark_leaks, collocations, language, licenses, line_dedup, private_data, quality,
                            repeated_passages, simhash, source_audit, source_mix, subwords, token_totals)
from stagecraft.session import scratch_path
from stagecraft.tables import read_table


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "severity", "cutoff")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document keeps once lines repeated across documents stay in their first holder only."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex.empty(spark).update(inserts=docs)
    cleaned = line_dedup.drop_lines(docs, index.all_repeated_lines())
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return benchmark_leaks.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = source_mix.mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its passages of 200 bytes that occur elsewhere."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that a third of them took no part in."""
    docs = read_table(spark, base_dir, "documents")
    held_out = language.is_held_out(F.col("doc_id"))
    predicted = language.identify(docs, language.train(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def private_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal identifiers of every document, plain and disguised."""
    found = private_data.find_private_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(F.col("plain_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License names and notices of every document."""
    found = licenses.find_licenses(read_table(spark, base_dir, "documents"))
    exact = F.filter("places", lambda p: p["exact"])
    starts = F.transform(exact, lambda p: p["first_word"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"),
                        labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def token_totals_by_source(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a first commit of all documents.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = token_totals.count_tokens(read_table(spark, base_dir, "documents"), ranks_file)
    stored = token_totals.TokenTotals(spark, scratch_path(spark, f"tokens-{uuid.uuid4().hex}"))
    stored.commit("all documents", token_totals.changes(inserted=counted))
    return stored.totals()


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of every language differ in vocabulary, and by which terms."""
    return source_audit.audit_sources(read_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Size and digests of every document's subword ids and of the text decoded from them.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = subwords.encode_documents(read_table(spark, base_dir, "documents"), model_file)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
