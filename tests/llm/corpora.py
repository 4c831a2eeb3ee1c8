"""Helpers for building small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 !!",
    "É é İ ſ K",
    "a\xa0b c\x00d\x1c",
    "😀" * 150,
]

SYLLABLES = {
    "xa": ["ta", "ko", "mi", "ru", "sen", "no", "shi"],
    "xb": ["sch", "ung", "ei", "ber", "keit", "ü", "st"],
    "xc": ["жи", "ло", "ва", "ст", "ни", "ко", "ре"],
}


def generate_text(seed: object, num_words: int, lang: str = "xa") -> str:
    """Generate `num_words` synthetic words, grouped into sentences and lines."""
    rng, sentences = random.Random(f"{seed}"), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).rstrip()


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with placeholder tokens."""
    rng = random.Random(f"{seed}")
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with the rows in random order, in at most three partitions."""
    rows, column_names = list(rows), [
        column.split()[0] for column in schema.split(", ")
    ]
    random.Random(0).shuffle(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    return spark.createDataFrame(pa.table(columns), schema).coalesce(3)


def with_clashing_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one whose name requires quoting."""
    extra_cols = (f"'extra' AS `{name}`" for name in [*column_names.split(), "a.b c"])
    return df.selectExpr("*", *extra_cols)


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Read a Parquet table into a mapping from ID to text."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table["text"].to_pylist()))


def write_documents(
    data_dir: Path, texts: Mapping[int, str | None], **columns: list
) -> str:
    """Write a `documents` table to `data_dir` and return the directory path."""
    string_cols = {
        "text": list(texts.values()),
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        **columns,
    }
    arrays = {
        name: pa.array(values, pa.string()) for name, values in string_cols.items()
    }
    pq.write_table(
        pa.table({"doc_id": pa.array(list(texts), pa.int64()), **arrays}),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet files in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()
