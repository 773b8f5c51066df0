"""Predefined corpus queries over a directory of ``<table>.parquet`` inputs. Each query processes the full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import find_contamination
from riskframe.llm.exact_dedup import find_exact_duplicates
from riskframe.llm.jaccard_join import jaccard_join
from riskframe.llm.language_id import identify_languages, train_language_model
from riskframe.llm.license_scan import find_licenses
from riskframe.llm.mixing import schedule_sources
from riskframe.llm.quality import score_quality, train_quality_model
from riskframe.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from riskframe.llm.token_counts import Tokenizer, length_histogram
from riskframe.sources import storage


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(storage.join(data_dir, f"{table}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_input(spark, data_dir, "documents"),
        read_input(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return find_secrets(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in SECRET_PATTERNS),
        F.sha2(_format_spans(pattern_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        count_spans(RANDOM_KIND),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token lengths, with how much a context limit of each length would retain."""
    return length_histogram(read_input(spark, data_dir, "documents"), Tokenizer())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic votes."""
    documents = read_input(spark, data_dir, "documents")
    return score_quality(documents, train_quality_model(documents))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in the group as kept."""
    return find_exact_duplicates(read_input(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return jaccard_join(read_input(spark, data_dir, "documents")).classes()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    documents = read_input(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, their terms, the highest template coverage, and all spans."""

    def format_distinct(field: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.col("matches")[field])), ","
        )

    return find_licenses(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("long").alias("n_matches"),
        format_distinct("license").alias("licenses"),
        format_distinct("terms").alias("terms"),
        F.zeroifnull(F.array_max("matches.coverage")).alias("coverage"),
        _format_spans(F.col("matches"), "license", "start", "end").alias("spans"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a mix with source weights capped at twice the mean source size."""
    return schedule_sources(read_input(spark, data_dir, "documents"))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining the given fields of each span with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
