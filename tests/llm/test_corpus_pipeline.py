import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from riskframe.llm.texts import limit_arrow_batch_size
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    replace_random_words,
    collect_doc_ids,
    generate_text,
)
from tests.support import write_parquet

BENCHMARK_SCHEMA = "item_id long, text string"


def test_each_stage_drops_its_target_documents_and_keeps_clean_ones(spark, tmp_path):
    question = generate_text(999, 25)
    clean_texts = {
        doc_id: generate_text(doc_id, 120, ("en", "de")[doc_id % 2])
        for doc_id in range(100)
    }
    texts_to_drop = {
        200: "12345 !!!",
        -1: clean_texts[0],
        201: replace_random_words(clean_texts[2], 1, 0),
        202: replace_random_words(clean_texts[2], 1, 1),
        203: f"{generate_text(203, 80)} {question.upper()}",
    }
    rows = [
        (doc_id, text, ("en", "de")[doc_id % 2], f"s{doc_id % 3}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [(doc_id, text, None, "s0") for doc_id, text in texts_to_drop.items()]
    write_parquet(
        tmp_path / "documents.parquet", rows, StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, question)],
        StructType.fromDDL(BENCHMARK_SCHEMA),
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(mixed_df.select("doc_id", "text").collect()) == list(
        clean_texts.items()
    )
    assert mixed_df.columns == ["doc_id", "text", "lang", "source", "slot", "offset"]


@pytest.mark.parametrize(("rows", "expected"), [(100, [4, 5, 6, None]), (0, [])])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, rows, expected):
    docs_df = make_edge_case_documents(spark).limit(rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(None, None)],
        StructType.fromDDL(BENCHMARK_SCHEMA),
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_doc_ids(mixed_df) == expected and mixed_df.columns == [
        *docs_df.columns,
        "slot",
        "offset",
    ]


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    def get_max_batch_rows(session) -> int:
        limit_arrow_batch_size(session)
        texts_df = session.range(3000, numPartitions=1).selectExpr(
            "repeat(concat(id % 10, 'x'), 5000) AS text"
        )
        batch_size_udf = F.arrow_udf(
            lambda values: pa.array([len(values)] * len(values)), "long"
        )
        return texts_df.select(F.max(batch_size_udf("text"))).first()[0]

    configured_session = spark.newSession()
    configured_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "100m")
    assert (
        get_max_batch_rows(spark.newSession()) < 500
        and get_max_batch_rows(configured_session) == 3000
    )
