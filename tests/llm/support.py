"""Synthetic text, edge-case rows and shared helpers for the corpus tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing ly".split(),
    "de": "sch ein ung ch ge be ver keit ä ü ß zu pf".split(),
    "ru": "ст но ен то на ов ра ко ли ый щ ж".split(),
}
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row place text_sha256 keep_id group_size digest kept set_id class_id score key level name block".split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, blank and very long texts, a duplicate row and conflicting column names."""
    rows = [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \n\t", "en", "web"),
        (4, generate_text(4, 200_000), "en", "web"),
        (5, generate_text(5, 60, "de"), "de", "books"),
        (5, generate_text(5, 60, "de"), "de", "books"),
        (6, generate_text(6, 60), None, None),
        (None, generate_text(7, 60), "en", "web"),
        (None, None, None, None),
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}


def collect_doc_ids(df: DataFrame) -> list[int | None]:
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
