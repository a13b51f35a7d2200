"""Jobs that apply the saved segments to the current cohort: assignment, profiling and cluster quality metrics."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators import kmeans
from carestrata.operators.blocks import VectorBlocks
from carestrata.operators.cleaning import CleaningRules
from carestrata.operators.frames import local_frame
from carestrata.operators.segments import (
    inertia_by_segment,
    profile_segments,
    scale_profiles,
)
from carestrata.operators.silhouette import (
    Partition,
    euclidean_silhouettes,
    squared_silhouettes,
)
from carestrata.plans.scoring import encode_cohort
from carestrata.schema import PATIENT_ID
from carestrata.session import run_concurrently
from carestrata.sources.tables import read_table

__all__ = [
    "assign_segments",
    "patient_silhouette_squared",
    "refine_segment_centroids",
    "segment_heatmap",
    "segment_inertia",
    "segment_profiles",
    "segment_silhouette",
]


def assign_segments(
    spark: SparkSession, data_dir: str, release_dir: str | None = None
) -> DataFrame:
    """Assign each patient to the nearest saved segment, returning its label and the distance to its centroid."""
    encoded, release = encode_cohort(spark, data_dir, release_dir)
    distance = F.sqrt("squared_distance").alias("distance")
    return release.segments.assign(encoded, "vector").select(
        PATIENT_ID, "cluster_id", "cluster_label", distance
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned patient data by segment, and recompute each segment's label and care priority."""
    (encoded, release), rules = run_concurrently(
        spark,
        lambda: encode_cohort(spark, data_dir),
        lambda: CleaningRules.fit(read_table(spark, data_dir, "patients")),
    )
    return profile_segments(rules.apply(release.segments.assign(encoded, "vector")))


def segment_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each profile measure for comparison across segments."""
    return scale_profiles(segment_profiles(spark, data_dir))


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia (within-cluster sum of squares) of the saved segments on the current cohort."""
    encoded, release = encode_cohort(spark, data_dir)
    return inertia_by_segment(
        release.segments.assign(encoded, "vector"), release.segments
    )


def patient_silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's exact squared-distance silhouette score, to find patients near a segment boundary."""
    encoded, release = encode_cohort(spark, data_dir)
    return squared_silhouettes(
        encoded.select(PATIENT_ID, "vector"), release.segments, "vector"
    ).drop("vector")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean Euclidean silhouette score for each saved segment and overall."""
    encoded, release = encode_cohort(spark, data_dir, costly=True)
    centroids, rows = release.segments.centroids, []
    with VectorBlocks(encoded, "vector") as blocks:
        if (summary := kmeans.condense(blocks)) is not None:
            (silhouettes,) = euclidean_silhouettes(
                blocks, summary, [Partition(np.array(list(centroids.values())))]
            )
            rows = [
                (cluster_id, int(size), silhouettes.mean(index), silhouettes.mean())
                for index, (cluster_id, size) in enumerate(
                    zip(centroids, silhouettes.sizes)
                )
                if size
            ]
    return local_frame(
        spark,
        rows,
        "cluster_id int, n_patients bigint, silhouette double, overall_silhouette double",
    )


def refine_segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means on the current cohort, warm-starting from the saved centroids and preserving cluster IDs."""
    encoded, release = encode_cohort(spark, data_dir, costly=True)
    centroids = release.segments.centroids
    with VectorBlocks(encoded, "vector") as blocks:
        result, n_iterations = kmeans.refine(blocks, np.array(list(centroids.values())))
    rows = [
        (cluster_id, center.tolist(), int(size), float(inertia), n_iterations)
        for cluster_id, center, size, inertia in zip(
            centroids, result.centers, result.sizes, result.costs
        )
    ]
    return local_frame(
        spark,
        rows,
        "cluster_id int, centroid array<double>, n_patients bigint, inertia double, rounds int",
    )
