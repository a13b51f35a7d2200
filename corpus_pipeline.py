"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return the columns of ``documents``.
Rows with a null ``doc_id`` are dropped, null text is treated as empty, extra columns pass through regardless
of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.llm import jobs
from carestrata.llm.importance import resample_by_importance
from carestrata.llm.jaccard_join import jaccard_join
from carestrata.llm.line_chunks import remove_repeated_chunks
from carestrata.llm.tables import filter_documents_by_id, read_corpus_table
from carestrata.llm.vocabulary import Vocabulary
from carestrata.sources.tables import table_path
from carestrata.sources.workspace import Workspace, fingerprint


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting the high-quality documents in ``labels``.

    Toxic and blank texts are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_documents_by_id(
        docs,
        resample_by_importance(docs, read_corpus_table(spark, sf_dir, "labels")).filter(
            "keep"
        ),
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated chunks of lines and recompute ``n_chars``.

    Documents left blank by the removal are dropped. Duplicate rows are retained and get the same text.
    """
    cleaned_df = remove_repeated_chunks(docs)
    cleaned_df = cleaned_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    ).select("doc_id", "text")
    updated_df = (
        docs.drop("text")
        .join(cleaned_df, "doc_id")
        .withColumn("n_chars", F.length("text"))
    )
    return updated_df.to(docs.schema.toNullable())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact and near duplicates."""
    return filter_documents_by_id(
        docs, jaccard_join(docs).filter("doc_id = class_id")
    ).dropDuplicates(["doc_id"])


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample half of the tokens, with a more balanced distribution of sources, languages and topics.

    A null source or language is treated as its own category. Duplicate rows are kept or dropped together.
    """
    return jobs.balanced_mixture(docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks into sequences of 4,096 tokens. Empty text counts as one token."""
    return jobs.plan_sequences(docs)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each output is written under ``corpus/`` and read back by the next stage.

    Rerun with the same ``out_dir`` to resume after an interruption. Completed stages are skipped unless the
    input tables, the tokenizer or the previous stage's output have changed.
    """
    workspace = Workspace.open(spark, out_dir) / "corpus"
    table_fingerprints = (
        fingerprint(spark, table_path(sf_dir, name)) for name in ("documents", "labels")
    )
    input_fingerprint = " ".join(
        [*table_fingerprints, Vocabulary.load(jobs.PACKING_TOKENIZER).version()]
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        (workspace / name).run_stage(
            input_fingerprint,
            lambda _: workspace.write_table(name, stage(spark, docs, sf_dir)),
        )
        docs, input_fingerprint = workspace.read_table(name), fingerprint(
            spark, workspace.path(name)
        )
    return docs
