"""Queries that run each operator on a full table with production settings and return per-row summaries.

Each query takes a Spark session and the directory containing the Parquet tables.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import (
    chat,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    repeats,
    token_store,
    warc_reader,
    warc_writer,
)
from shelfrank.llm.corpus import read_table, stored, use_small_batches
from shelfrank.llm.language import LanguageModel
from shelfrank.llm.licenses import LicenseScan
from shelfrank.session import new_shared_folder, repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Hold out 20% of the documents from training to evaluate predictions.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, true)"

# DuckDB SQL equivalent of `chat_perspectives`.
CHAT_PERSPECTIVES_SQL = (
    files("shelfrank.llm") / "sql" / "chat_perspectives.sql"
).read_text()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture the same size as the corpus."""
    sizes = stored(mixing.document_sizes(_read_documents(spark, data_dir)))
    plan = mixing.MixturePlan.plan(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return plan.allocate(sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each document's token ids, then read them back and return their offset and checksum."""
    return write_and_summarize_tokens(
        read_table(spark, data_dir, "documents"), output_dir
    )


def write_and_summarize_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Like `token_files`, but for any documents DataFrame. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    use_small_batches(docs.sparkSession)
    output_path = output_dir or new_shared_folder(docs.sparkSession)
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store.write_tokens(docs, output_path, tokenizer_file, END_OF_DOCUMENT)
    return token_store.read_tokens(docs.sparkSession, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "frame_bytes"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicates.cluster_near_duplicates(_read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return LicenseScan.run(read_table(spark, data_dir, "documents")).documents()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = _read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{HOLDOUT_CONDITION} AS held_out"
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes; return per-document counts and a hash of the remaining text."""
    return repeats.remove_repeats(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and report the best-matching item."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals, probability of being good, and filter decision."""
    signals = stored(
        quality.with_signals(
            _read_documents(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = quality.LabelModel.fit(signals).judge(signals)
    return scored.select(
        "doc_id", *signal_columns, "base_failed", "kept", "p_good", "objections"
    )


def web_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    use_small_batches(spark)
    archives = warc_writer.write_pages(
        read_table(spark, data_dir, "pages"), output_dir or new_shared_folder(spark)
    )
    return warc_reader.read_pages(archives).drop("html")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return repartition_small_scan(read_table(spark, data_dir, "documents"))
