import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from docketbell.llm.queries import read_table
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    collect_checked_results,
)
from tests.support import rows

QUESTION = "which of the twelve made up words below would a model have learned by heart"


def write_corpus(spark, data_dir, docs, labels):
    docs_df = documents(
        spark, [(*doc, "en", None) for doc in docs], ", lang string, source string"
    )
    conflicting_columns = {
        name: lit(name)
        for name in ("keep", "original", "row", "n_lines", "n_hit", "component_id")
    }
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long"), **conflicting_columns}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted():
    generator = TextGenerator(21)
    docs = {
        doc_id: generator.prose(generator.rng.randint(4, 60)) for doc_id in range(60)
    }
    # Inject synthetic spam, an exact duplicate, a duplicate line, a reflowed duplicate and a leaked benchmark question.
    docs |= {
        doc_id: f"{generator.phrase(2).upper()}!!! " * 30 for doc_id in range(100, 125)
    }
    docs[2] = "\n".join(generator.phrase(12) + "." for _ in range(20))
    docs[200] = docs[1]
    docs[201] = f"{generator.prose(9)}\n{docs[2].splitlines()[0]}"
    docs[202] = docs[2].replace("\n", " ")
    docs[203] = f"{generator.prose(9)} {QUESTION} {generator.prose(9)}"
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, planted):
    labels = [(doc_id, int(doc_id < 100)) for doc_id in planted if doc_id < 120]
    data_dir = write_corpus(
        spark, tmp_path, [*planted.items(), *make_edge_case_rows()], labels
    )
    docs_df = read_table(spark, data_dir, "documents")
    texts_by_stage = []
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        result_df = run_stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        output_rows = collect_checked_results(
            docs_df, "doc_id", "text", "n_chars", "keep", "n_lines", "n_hit"
        )
        assert all(
            rest == [len(text), "keep", "n_lines", "n_hit"]
            for _, text, *rest in output_rows
        )
        texts_by_stage.append(
            {doc_id: text for doc_id, text, *_ in output_rows if doc_id in planted}
        )

    expected = {
        doc_id: text for doc_id, text in planted.items() if not 100 <= doc_id < 200
    }
    assert texts_by_stage[0] == expected
    del expected[200]
    expected[201] = planted[201].rpartition("\n")[0]
    assert texts_by_stage[1] == expected
    del expected[202]
    assert texts_by_stage[2] == expected
    assert texts_by_stage[3] == expected | {203: planted[203].replace(QUESTION, "")}
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert pieces_df.where("start = 0").count() == docs_df.count()


def test_pipeline_packs_sample_corpus(spark, small_dir):
    packed_ids = {
        doc_id for (doc_id,) in rows(corpus_pipeline.run(spark, small_dir), "doc_id")
    }
    low_quality_ids = {
        doc_id
        for (doc_id,) in rows(
            read_table(spark, small_dir, "labels").where("quality = 0"), "doc_id"
        )
    }
    assert (
        len(packed_ids) > 0.7 * read_table(spark, small_dir, "documents").count()
        and not packed_ids & low_quality_ids
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
