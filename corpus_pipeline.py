"""Corpus pipeline: language identification, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last return rows from their input with every column preserved, regardless of its name.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import mixing
from shelfrank.llm.corpus import read_table, stored, use_small_batches
from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.language import LanguageModel
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.queries import SOURCE_WEIGHTS, write_and_summarize_tokens
from shelfrank.session import repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a labelled language.

    If there are no labelled rows to train on, every text that contains a letter is kept.
    """
    use_small_batches(spark)
    model = LanguageModel.fit(docs)
    return (
        model.keep_identified(docs)
        if model.languages
        else docs.filter(r"text RLIKE r'\p{L}'")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates. Null ids are kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the `benchmark` table. Rows with null text are kept."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its weight. Repeated rows keep their id."""
    sizes = stored(mixing.document_sizes(docs))
    return mixing.MixturePlan.plan(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    ).take(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids, then read them back and return each row's location and checksum."""
    return write_and_summarize_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared folder."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
