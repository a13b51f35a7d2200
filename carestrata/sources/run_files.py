"""Parsers for text artifacts from previous runs. Each input row holds one whole file as ``content``.

Malformed files produce no rows, and no file can fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.classification import CONFUSION_CELLS
from carestrata.functions.delimited import (
    csv_fields,
    json_members,
    json_scalars,
    strict_number_sql,
    without_carriage_return,
)
from carestrata.functions.literals import array, text

_EPOCH_SCHEMA = "struct<epoch: int, phase: string, train_loss: double, train_acc: double, val_loss: double, val_acc: double>"
_WHITE_SPACE = r"\s"


def _has_no_nulls(values: Column, depth: int) -> Column:
    """Check that arrays nested ``depth`` levels deep contain no nulls."""
    return (
        F.forall(values, lambda value: _has_no_nulls(value, depth - 1))
        if depth
        else values.isNotNull()
    )


def _parse_model_lists(files_df: DataFrame, value_type: str, depth: int) -> DataFrame:
    """Return one row per ``model`` and its ``value`` for files that are a single JSON object of null-free arrays."""
    members = F.col("members")
    is_complete = F.forall(
        members, lambda member: _has_no_nulls(member["value"], depth)
    )
    parsed_df = files_df.select(
        "file_id", "run_id", json_members(F.col("content"), value_type).alias("members")
    )
    return parsed_df.select(
        "file_id",
        "run_id",
        F.inline(F.when(is_complete, members)).alias("model", "value"),
    )


def parse_training_curves(files_df: DataFrame) -> DataFrame:
    """Parse JSON training logs into one row per model and epoch.

    ``is_best`` marks the first epoch with the highest validation accuracy.
    """
    accuracies_sql = "transform(value, entry -> nanvl(entry.val_acc, NULL))"
    curves_df = _parse_model_lists(files_df, f"array<{_EPOCH_SCHEMA}>", depth=1)
    curves_df = curves_df.withColumn(
        "best",
        F.expr(f"array_position({accuracies_sql}, array_max({accuracies_sql})) - 1"),
    )
    epochs_df = curves_df.select(
        "file_id",
        "model",
        "run_id",
        "best",
        F.posexplode("value").alias("position", "entry"),
    )
    return epochs_df.selectExpr(
        "file_id",
        "model",
        "position",
        "run_id",
        "entry.*",
        "position <=> best AS is_best",
    )


def parse_confusion_counts(files_df: DataFrame) -> DataFrame:
    """Extract the four counts of each 2x2 confusion matrix from JSON files."""
    matrices_df = _parse_model_lists(files_df, "array<array<bigint>>", depth=2)
    cell_exprs = (
        f"value[{label}][{prediction}] AS {cell}"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    valid_df = matrices_df.filter("transform(value, row -> size(row)) = array(2, 2)")
    return valid_df.selectExpr("file_id", "model", "run_id", *cell_exprs)


def _explode_data_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per line, skipping the header. ``line_no`` counts the header as line 1."""
    lines_df = files_df.select(
        "file_id",
        "run_id",
        F.posexplode(F.split("content", "\n")).alias("index", "line"),
    )
    line = without_carriage_return(F.col("line")).alias("line")
    return lines_df.filter("index > 0").select(
        "file_id", "run_id", F.expr("index + 1 AS line_no"), line
    )


def parse_tuned_settings(files_df: DataFrame) -> DataFrame:
    """Parse the JSON column of CSV tuning summaries into one typed row per hyperparameter."""
    records_df = _explode_data_lines(files_df).withColumn(
        "fields", csv_fields(F.col("line"))
    )
    params = json_scalars(F.when(F.size("fields") == 4, F.get("fields", 3)))
    params_df = records_df.select(
        "*", F.inline(params).alias("param", "number_value", "text_value")
    )
    return params_df.selectExpr(
        "file_id",
        "line_no",
        "param",
        "fields[0] AS model",
        f"{strict_number_sql('fields[1]', 'double', _WHITE_SPACE)} AS best_cv_roc_auc",
        "number_value",
        "text_value",
    )


def best_sweep_lines(files_df: DataFrame) -> DataFrame:
    """Return the first valid line with the highest silhouette score from each CSV of k, inertia and silhouette."""
    column_types = {"best_k": "int", "inertia": "double", "silhouette": "double"}
    cast_exprs = (
        f"{strict_number_sql(f'get(fields, {i})', sql_type, _WHITE_SPACE)} AS {name}"
        for i, (name, sql_type) in enumerate(column_types.items())
    )
    records_df = (
        _explode_data_lines(files_df)
        .withColumn("fields", F.split("line", ","))
        .filter(F.size("fields") == len(column_types))
    )
    valid_df = records_df.selectExpr(
        "file_id", "run_id", "line_no", *cast_exprs
    ).dropna(subset=list(column_types))
    best_df = valid_df.groupBy("file_id", "run_id").agg(
        F.count("*").cast("int").alias("n_candidates"),
        F.max_by(
            F.struct(*column_types), F.struct("silhouette", -F.col("line_no"))
        ).alias("best"),
    )
    return best_df.select("file_id", "run_id", "n_candidates", "best.*")


def compare_name_lists(files_df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Check whether each file lists exactly the ``expected`` names, one per line, and report the first mismatch."""
    trimmed_line_pattern = r"[^ \t\r\n](?:[^\n]*[^ \t\r\n])?"
    names = F.regexp_extract_all(
        F.coalesce("content", F.lit("")), F.lit(trimmed_line_pattern), 0
    )
    matches_sql = f"zip_with(names, {array(map(text, expected))}, (found, wanted) -> found <=> wanted)"
    compared_df = files_df.select("file_id", names.alias("names")).selectExpr(
        "*",
        f"CAST(nullif(array_position({matches_sql}, false), 0) - 1 AS INT) AS first_difference",
    )
    return compared_df.selectExpr(
        "file_id",
        "size(names) AS n_names",
        "first_difference IS NULL AS matches",
        "first_difference",
        "get(names, first_difference) AS found_name",
    )
