"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support import create_df, collect_sorted


def write_corpus(spark, output_dir, rows):
    docs_df = documents(
        spark, rows, "score", "class_id", "repeats", "secrets", "length"
    )
    null_col = F.lit(None).cast("string")
    docs_df = docs_df.withColumns(
        {"lang": null_col, "source": null_col, "n_chars": null_col.cast("long")}
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    story = generate_text("story", 300)
    shared_passage = generate_text("passage", 60)
    clean_text = generate_text("rude", 200)
    rows = [
        (1, edited(clean_text, 10, 11, 12, word="idiot")),
        (2, clean_text),
        (3, story),
        (4, edited(story, 100)),
        (5, f"{generate_text(5, 40)}:{shared_passage}!"),
        (6, f"{generate_text(6, 40)} {shared_passage}?"),
        (7, 'Use token = "9c4e1a7b30f8d25e6a1c47b9e0d3f852" here'),
    ]
    docs_df = write_corpus(spark, tmp_path, rows + EDGE_CASE_ROWS)
    input_schemas = []

    def record_input_schema(stage):
        return lambda *args: input_schemas.append(args[1].dtypes) or stage(*args)

    stages = [
        (name, record_input_schema(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    pieces = collect_sorted(
        packed_df.filter("doc_id BETWEEN 1 AND 9004"), "doc_id", "token_ids"
    )
    assert [
        (doc_id, tokenizer.decode(np.frombuffer(ids, "<u4")[:-1]))
        for doc_id, ids in pieces
    ] == [
        (2, clean_text),
        (3, story),
        (5, f"{generate_text(5, 40)}:!"),
        (6, f"{generate_text(6, 40)} ?"),
        (7, 'Use token = "<secret>" here'),
        (9001, ""),
        (9003, dict(EDGE_CASE_ROWS)[9003]),
        (9004, dict(EDGE_CASE_ROWS)[9004]),
    ]
    assert input_schemas == [docs_df.dtypes] * 5


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
