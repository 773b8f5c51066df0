"""Build a training mix from raw documents: language filtering, deduplication, decontamination and interleaving.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` must contain ``documents.parquet``
(doc_id, text, lang, source) and ``benchmark.parquet`` (item_id, text).

Every stage preserves the values of the rows it keeps, including extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.exact_dedup import drop_exact_duplicates
from riskframe.llm.jaccard_join import drop_near_duplicates
from riskframe.llm.language_id import filter_by_language, train_language_model
from riskframe.llm.mixing import mix_sources
from riskframe.llm.queries import read_input
from riskframe.llm.texts import limit_arrow_batch_size
from riskframe.session import get_session
from riskframe.sources import storage
from riskframe.sources.tables import write_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts with no confidently detected language.

    Null texts and texts without letters are also dropped. Filtering ignores a row's own label, null or not.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Rows with no id or no words are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item. Null texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents by ``slot`` and ``offset``, capping each source at twice the mean. Null counts as a source."""
    return mix_sources(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and write the mix to ``output`` or to scratch space.

    Each stage writes Parquet for the next stage to read. Intermediate output is deleted once the next
    stage has been written, so shared storage holds at most two copies of the corpus.
    """
    docs = read_input(spark, sf_dir, "documents")
    previous_dir = None
    for stage_number, (stage_name, stage_fn) in enumerate(PIPELINE_STAGES, 1):
        scratch_dir = storage.create_scratch_folder(spark, stage_name)
        target_path = (
            output
            if output and stage_number == len(PIPELINE_STAGES)
            else storage.join(scratch_dir.path, "rows")
        )
        with storage.scratch_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), target_path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = scratch_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to store the mix")
    args = parser.parse_args()
    run(get_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
