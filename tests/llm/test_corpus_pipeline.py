from __future__ import annotations

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from panelmill.llm.tables import read_table
from panelmill.sources.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, data_folder

ORIGINAL, COPY, QUOTING, LEAKING, JUNK = range(5000, 5005)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write the sample corpus with a synthetic case per stage, edge-case rows and helper column name collisions."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = data_folder("sf0.001")
    texts = [text for (text,) in read_sample_rows("sf0.001", "documents", "text")]
    vocabulary = " ".join(text for text in texts if text.startswith("The ")).split()
    unused_item = next(
        item
        for (item,) in read_sample_rows("sf0.001", "benchmark", "text")
        if item not in " ".join(texts)
    )
    synthetic_docs = {
        ORIGINAL: generate_text(1, 400, vocabulary),
        COPY: generate_text(1, 400, vocabulary).replace(" ", "  "),
        QUOTING: f"{generate_text(2, 200, vocabulary)}\n{generate_text(1, 60, vocabulary)}",
        LEAKING: f"{generate_text(3, 200, vocabulary)} {unused_item}",
        JUNK: generate_text(4, 200, vocabulary).upper().replace(" ", "!! "),
    }
    extra_df = create_documents_df(
        spark, [*synthetic_docs.items(), *edge_case_rows()]
    ).withColumn("n_chars", length("text").cast("bigint"))
    docs_df = read_table(spark, sample_dir, "documents").unionByName(
        extra_df, allowMissingColumns=True
    )
    colliding_cols = (
        "kept_text",
        "n_words",
        "others",
        "document",
        "row_key",
        "fingerprint",
        "tail_probability",
        "length",
    )
    docs_df.withColumns(dict.fromkeys(colliding_cols, lit("mine"))).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        read_table(spark, sample_dir, name).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_cleans_documents_and_preserves_schema(spark, corpus):
    docs_df = source_df = read_table(spark, corpus, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus), "stage")
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs_df.filter(
                    col("doc_id").between(ORIGINAL, JUNK)
                ).collect()
            }
        )
    assert [sorted(rows) for rows in stage_outputs] == [
        [ORIGINAL, COPY, QUOTING, LEAKING],
        [ORIGINAL, QUOTING, LEAKING],
        [ORIGINAL, QUOTING, LEAKING],
        [ORIGINAL, QUOTING],
    ]
    assert stage_outputs[3][ORIGINAL] == stage_outputs[0][ORIGINAL]
    assert (
        stage_outputs[3][QUOTING].text
        == stage_outputs[0][QUOTING].text.partition("\n")[0]
    )
    assert docs_df.filter(
        "NOT n_chars <=> length(text) OR kept_text != 'mine' OR others != 'mine'"
    ).isEmpty()
    packed_df = corpus_pipeline.run(spark, corpus)
    assert to_multiset(packed_df.filter("piece = 0").select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_folder("sf0.001"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
