from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_lines,
    random_text,
    add_conflicting_columns_and_null_row,
)
from tests.llm.test_jaccard_join import brute_force
from tests.llm.test_line_chunks import sequential_dedup
from tests.support import collect_by_key, read_rows


def test_each_stage_processes_full_output_of_previous_stage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    packed = corpus_pipeline.run(spark, str(data_dir), str(tmp_path)).collect()
    raw = collect_by_key(read_rows(data_dir / "documents.parquet"), "doc_id")
    filtered, trimmed, deduplicated, mixed = (
        collect_by_key(read_rows(tmp_path / "corpus" / name), "doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(row == raw[doc_id] for doc_id, row in filtered.items())
    outcomes = Counter(
        (
            "poor" if not row["quality"] else "toxic" if row["toxic"] else "clean",
            row["doc_id"] in filtered,
        )
        for row in read_rows(data_dir / "labels.parquet")
    )
    assert outcomes["clean", False] <= 0.01 * outcomes["clean", True]
    assert outcomes["poor", True] <= 0.05 * outcomes["poor", False]
    assert outcomes["toxic", True] <= 0.25 * outcomes["toxic", False]

    texts = dict(
        zip(filtered, sequential_dedup([row["text"] for row in filtered.values()]))
    )
    assert trimmed == {
        key: filtered[key] | {"text": text, "n_chars": len(text)}
        for key, text in texts.items()
        if text.strip()
    }
    clusters = brute_force([(doc_id, row["text"]) for doc_id, row in trimmed.items()])
    assert deduplicated == {
        cluster_id: trimmed[cluster_id] for _, cluster_id, _ in clusters
    }

    assert all(
        list(row.items()) == list(deduplicated[doc_id].items())
        for doc_id, row in mixed.items()
    )
    assert (
        len(raw)
        > len(filtered)
        > len(trimmed)
        > len(deduplicated)
        > 1.5 * len(mixed)
        > 0.6 * len(deduplicated)
    )
    assert {row.doc_id for row in packed} == mixed.keys()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_schema_on_edge_case_and_empty_inputs(
    spark, data_root, name, stage
):
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            random_text(1, 100_000),
            *["\n".join(random_lines(2, 5))] * 2,
        ],
    )
    docs = add_conflicting_columns_and_null_row(
        docs.union(docs).withColumn("lang", F.lit(None).cast("string"))
    )
    result_df = stage(spark, docs, str(data_root / "sf0.001"))
    assert result_df.dtypes == docs.dtypes
    assert set(Counter(row.doc_id for row in result_df.collect()).values()) == {
        1 if name == "jaccard_join" else 2
    }
    assert stage(spark, docs.limit(0), str(data_root / "sf0.001")).isEmpty()


def test_pack_sequences_handles_edge_case_and_empty_inputs(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    packed_df = corpus_pipeline.pack_sequences(
        spark, add_conflicting_columns_and_null_row(docs.union(docs)), ""
    ).filter("piece = 0")
    assert Counter(row.doc_id for row in packed_df.collect()) == dict.fromkeys(
        range(len(EDGE_CASE_TEXTS)), 2
    )
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").isEmpty()


def test_resumes_after_interruption_and_restarts_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "tables"
    out_dir = str(tmp_path / "out")
    calls = []

    def write_documents(n_documents: int) -> None:
        documents(spark, ["text"] * n_documents).write.mode("overwrite").parquet(
            str(data_dir / "documents.parquet")
        )

    def drop_first(spark, docs, sf_dir):
        calls.append("drop")
        return docs.filter("doc_id > 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("stop")
        if calls.count("stop") == 1:
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop", drop_first), ("stop", fail_once)]
    )
    spark.range(1).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        str(data_dir / "labels.parquet")
    )
    write_documents(3)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(data_dir), out_dir)
    assert [
        corpus_pipeline.run(spark, str(data_dir), out_dir).count() for _ in range(2)
    ] == [2, 2]
    assert calls == ["drop", "stop", "stop"]
    write_documents(1)
    assert corpus_pipeline.run(spark, str(data_dir), out_dir).isEmpty()
    assert calls[3:] == ["drop", "stop"]
