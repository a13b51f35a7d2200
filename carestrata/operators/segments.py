"""Assign patients to segments and profile each segment."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.care_rules import risk_band, classify_segment
from carestrata.functions.literals import text
from carestrata.functions.vectors import nearest_centroid
from carestrata.operators.frames import local_frame, global_window
from carestrata.schema import TARGET

# Maps each segment profile measure to the cleaned column it averages.
PROFILE_MEANS = {
    "avg_age": "age",
    "avg_bmi": "bmi",
    "avg_hba1c": "hba1c",
    "avg_fasting_glucose": "fasting_glucose",
    "avg_systolic_bp": "systolic_bp",
    "avg_adherence": "medication_adherence_pct",
    "avg_genetic_risk": "genetic_risk_score",
    "risk_rate": TARGET,
}


@dataclass(frozen=True)
class Segmentation:
    """Centroids and labels keyed by cluster id. Labels may be missing or duplicated; the id identifies a segment."""

    centroids: Mapping[int, Sequence[float]]
    labels: Mapping[int, str | None] = field(default_factory=dict)

    @classmethod
    def from_records(cls, segments: Iterable[Mapping]) -> Segmentation:
        """Build a segmentation from records with ``cluster_id``, ``label`` and ``centroid``."""
        by_id = {
            segment["cluster_id"]: segment
            for segment in sorted(segments, key=lambda s: s["cluster_id"])
        }
        return cls(
            {i: s["centroid"] for i, s in by_id.items()},
            {i: s["label"] for i, s in by_id.items()},
        )

    def to_records(self) -> list[dict]:
        return [
            {
                "cluster_id": cluster_id,
                "label": self.labels.get(cluster_id),
                "centroid": list(centroid),
            }
            for cluster_id, centroid in self.centroids.items()
        ]

    def label(self, cluster_id_col: str = "cluster_id") -> Column:
        """Map a cluster id column to labels. Unlabeled clusters get a default such as 'Cluster 2'."""
        names = {
            i: f"Cluster {i}" if self.labels.get(i) is None else self.labels[i]
            for i in self.centroids
        }
        return F.expr(
            f"CASE {cluster_id_col} {' '.join(f'WHEN {i} THEN {text(name)}' for i, name in names.items())} END"
        )

    def assign(self, df: DataFrame, vector_col: str) -> DataFrame:
        """Add the nearest segment's ``cluster_id``, ``squared_distance`` and ``cluster_label``."""
        assigned_df = df.withColumn(
            "nearest", nearest_centroid(vector_col, self.centroids)
        )
        return assigned_df.select(*df.columns, "nearest.*").withColumn(
            "cluster_label", self.label()
        )


def profile_segments(patients_df: DataFrame) -> DataFrame:
    """Compute the size, clinical means, label and care priority of each ``cluster_id`` from cleaned patient rows."""
    means = [F.avg(column).alias(measure) for measure, column in PROFILE_MEANS.items()]
    profiles = patients_df.groupBy("cluster_id").agg(
        F.count("*").alias("n_patients"), *means
    )
    return profiles.withColumn("rule", classify_segment()).select(
        *profiles.columns, "rule.*"
    )


def scale_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per segment and measure, min-max scaled to [0, 1] across segments."""
    unpivoted_df = profiles.withColumn(
        "risk_band", risk_band(F.col("risk_rate"))
    ).unpivot(["cluster_id", "risk_band"], list(PROFILE_MEANS), "measure", "raw_value")
    value = F.col("raw_value")
    window = Window.partitionBy("measure")
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    scaled = (value - min_value) / (max_value - min_value + 1e-9)
    return unpivoted_df.select(
        "cluster_id", "measure", value, scaled.alias("scaled_value"), "risk_band"
    )


def inertia_by_segment(assigned_df: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Return the size and sum of squared distances of every segment, including empty ones, and the total inertia."""
    patients_df = assigned_df.selectExpr(
        "cluster_id", "1L AS n_patients", "squared_distance AS inertia"
    )
    zero_rows_df = local_frame(
        assigned_df.sparkSession,
        [(i, 0, 0.0) for i in segmentation.centroids],
        patients_df.schema,
    )
    totals = (
        patients_df.union(zero_rows_df)
        .groupBy("cluster_id")
        .agg(*(F.sum(name).alias(name) for name in patients_df.columns[1:]))
    )
    return totals.withColumn("total_inertia", F.sum("inertia").over(global_window()))
