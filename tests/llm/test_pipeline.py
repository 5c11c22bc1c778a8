"""Tests for the pipeline stages, from raw documents to packed sequences."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from cashloom.llm.queries import read_table
from cashloom.session import materialize
from cashloom.sources.store import FolderInUseError
from tests.llm.corpora import (
    create_test_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, ids_of):
    rng = random.Random(8)
    clean_texts = [generate_random_text(rng, 900) for _ in range(12)]
    passage = " ".join(clean_texts[1].split()[100:160])
    unique_text = generate_random_text(rng, 100)
    texts = [
        *clean_texts[:8],
        *(f"Subscribe to our letter\n{text}" for text in clean_texts[8:]),
        "Too short.",
        clean_texts[0],
        f"{clean_texts[0]} indeed",
        f"{unique_text}<{passage}>",
        passage,
    ]
    rows = [(i, text, "en", "ab"[i >= 4], len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    schema, stage_outputs = docs.dtypes, {}
    for name, stage in STAGES.items():
        assert docs.dtypes == schema
        docs = materialize(stage(spark, docs, ""))
        stage_outputs[name] = sorted(docs.collect())

    def get_output_texts(name):
        assert all(row.n_chars == len(row.text) for row in stage_outputs[name])
        return [row.text for row in stage_outputs[name]]

    assert get_output_texts("quality_rules") == clean_texts + texts[13:]
    assert get_output_texts("simhash_near_dedup") == clean_texts + texts[15:]
    assert get_output_texts("suffix_array_dedup") == [*clean_texts, f"{unique_text}<>"]

    word_counts = Counter(
        row.source
        for row in stage_outputs["source_mixing"]
        for _ in split_words(row.text)
    )
    assert word_counts == pytest.approx(
        {"a": 10_900 * 5 / 7, "b": 10_900 * 2 / 7}, abs=64
    )
    packed_ids = np.frombuffer(
        b"".join(row.ids for row in stage_outputs["best_fit_packing"]), "<u4"
    )
    mixed_ids = [
        token for text in get_output_texts("source_mixing") for token in ids_of(text)
    ]
    assert Counter(packed_ids) == Counter(mixed_ids)


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_cases_and_extra_columns(spark, with_conf, name):
    with_conf({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    docs = create_test_df(spark, make_edge_case_documents())
    result = STAGES[name](spark, docs, "")
    assert 1 in {row.doc_id for row in result.collect()}
    assert result.dtypes == docs.dtypes or name == "best_fit_packing"


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_fully_filtered_input_produces_empty_output(spark, tmp_path, rows):
    create_test_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name: str, doc_id_expr: str):
        def apply(_spark, docs, _folder):
            started_stages.append(name)
            return docs.selectExpr(f"{doc_id_expr} AS doc_id")

        return name, apply

    def run_pipeline(scale_expr: str) -> dict[str, list[int]]:
        stages = [
            make_stage("shift", "doc_id + 1"),
            make_stage("scale", scale_expr),
            make_stage("flip", "-doc_id"),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        tables = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return {
            name: sorted(row.doc_id for row in df.collect())
            for name, df in tables.items()
        }

    append_writer = spark.range(2).toDF("doc_id").write.mode("append")
    append_writer.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_pipeline("if(doc_id = 2, raise_error('stopped'), doc_id * 10)")
    for _ in range(2):
        assert run_pipeline("doc_id * 10") == {
            "shift": [1, 2],
            "scale": [10, 20],
            "flip": [-20, -10],
        }
    assert started_stages == ["shift", "scale", "scale", "flip"]

    append_writer.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(FolderInUseError):
        run_pipeline("doc_id * 10")


@pytest.mark.parametrize(
    "name", ["quality_rules", "simhash_near_dedup", "source_mixing"]
)
def test_stage_shuffles_text_once(spark, sample, with_conf, capsys, name):
    with_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    STAGES[name](spark, read_table(spark, sample, "documents"), sample).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*(row|text)#", capsys.readouterr().out))
        == 1
    )
