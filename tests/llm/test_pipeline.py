import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import random_text
from wickline.llm.queries import planned_sequences
from wickline.session import materialize_scratch_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(spark, tmp_path):
    spark.range(300).selectExpr("id AS doc_id", "int(id < 60) AS toxic").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_stages_produce_expected_output_and_preserve_clean_documents(spark, folder):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 3000)
    clean_texts = {doc_id: random_text(rng, 80) for doc_id in range(60, 300)} | {
        300: long_text,
        306: None,
    }
    # "zorbglim" is a synthetic toxic term.
    texts = clean_texts | {
        doc_id: f"{random_text(rng, 40)} zorbglim {random_text(rng, 40)}"
        for doc_id in [*range(60), 310]
    }
    texts |= {301: long_text, 302: f"{long_text} end", 307: "", 305: passage}
    texts |= {
        doc_id: f"{random_text(rng, 200)}{doc_id}{passage}{doc_id % 10}"
        for doc_id in (303, 304)
    }
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][doc_id % 3],
            None if text is None else len(text),
        )
        for doc_id, text in texts.items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[0]], DOCUMENT_SCHEMA)
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("score", "key", "kept", "shard", "length")}
    )

    stage_dfs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(
            materialize_scratch_table(stage(spark, stage_dfs[-1], folder), name)
        )
    non_toxic, doc_deduped, span_deduped, mixed, pieces = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in non_toxic} == set(range(60, 308))
    assert sorted(row.doc_id for row in doc_deduped) == sorted(
        [*clean_texts, 303, 304, 305]
    )
    assert {row.doc_id: row.text for row in span_deduped} == clean_texts | {
        i: texts[i].replace(passage, "") for i in (303, 304)
    }
    assert all(row.n_chars == (row.text and len(row.text)) for row in span_deduped)
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in (span_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert {row[5:] for row in mixed} == {("own",) * 5}
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    sequences = {
        row.sequence_id: row.ids for row in planned_sequences(*stage_dfs[-2:]).collect()
    }
    for piece in pieces:
        assert (
            zlib.crc32(
                sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            )
            == piece.ids_crc32
        )


def test_pipeline_handles_empty_input_and_skips_completed_stages_on_rerun(
    spark, folder, monkeypatch
):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, folder, f"{folder}/out").count() == 0
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    corpus_pipeline.main([folder, f"{folder}/out"])
    assert "ids" in spark.read.parquet(f"{folder}/out/sequences.parquet").columns
