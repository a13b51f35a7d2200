"""Screen uploaded eye images. All transformations are row-wise, so batch and streaming jobs share them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.severity import NUM_SEVERITIES, grading_columns
from carestrata.operators.image_classifier import ImageClassifier
from carestrata.operators.images import extract_image_descriptors
from carestrata.schema import PATIENT_ID


def screen(uploads: DataFrame, model: ImageClassifier) -> DataFrame:
    """Assign each upload a ``status`` of not_image, unreadable or graded, and add results for the graded ones."""
    if len(model.classes) > NUM_SEVERITIES:
        raise ValueError(
            f"Screening knows {NUM_SEVERITIES} severities, but the model has the classes {model.classes}."
        )
    has_image_content_type = F.coalesce(
        F.col("content_type").startswith("image/"), F.lit(False)
    )
    candidates_df = uploads.select(
        "upload_id",
        PATIENT_ID,
        has_image_content_type.alias("claims_image"),
        F.when(has_image_content_type, F.col("content")).alias("content"),
    )
    # Pad with zero probabilities for severities that had no class in the training folder.
    zero_padding = F.array_repeat(F.lit(0.0), NUM_SEVERITIES - len(model.classes))
    scored_df = model.classify(extract_image_descriptors(candidates_df)).withColumn(
        "probabilities", F.concat("probabilities", zero_padding)
    )
    status = F.expr(
        "CASE WHEN NOT claims_image THEN 'not_image' WHEN readable THEN 'graded' ELSE 'unreadable' END AS status"
    )
    return scored_df.select(
        "upload_id",
        PATIENT_ID,
        status,
        *grading_columns(F.col("prediction"), "probabilities"),
    )


def graded(results: DataFrame) -> DataFrame:
    return results.filter("status = 'graded'")


def rejected(results: DataFrame) -> DataFrame:
    """Return the ungraded uploads, with the rejection reason in ``status``."""
    return results.filter("status != 'graded'").select(
        "upload_id", PATIENT_ID, "status"
    )


OUTPUTS = {"graded": graded, "rejected": rejected}
