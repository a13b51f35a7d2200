"""Loading saved model releases. The table has one row per release and doesn't grow with the cohort."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.operators.frames import local_frame
from carestrata.operators.release import Release
from carestrata.schema import TABLE_SCHEMAS
from carestrata.sources.tables import read_table, table_path
from carestrata.sources.workspace import MissingModelError, path_exists


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``model_releases`` table, or return an empty DataFrame if it does not exist."""
    if not path_exists(spark, table_path(data_dir, "model_releases")):
        return local_frame(spark, [], TABLE_SCHEMAS["model_releases"])
    return read_table(spark, data_dir, "model_releases")


def _missing_release_error(data_dir: str) -> MissingModelError:
    return MissingModelError(
        f"There is no saved model release in {table_path(data_dir, 'model_releases')}."
    )


def load_latest_release(spark: SparkSession, data_dir: str) -> Release:
    """Load the release with the highest ``release_id``."""
    row = read_releases(spark, data_dir).orderBy(F.desc("release_id")).first()
    if row is None:
        raise _missing_release_error(data_dir)
    return Release.from_row(row)


def iter_release_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 8
) -> Iterator[list[Release]]:
    """Yield all releases in batches, oldest batch first, loading at most ``batch_size`` into memory at a time."""
    releases_df = read_releases(spark, data_dir)
    release_ids = sorted(
        row.release_id for row in releases_df.select("release_id").collect()
    )
    if not release_ids:
        raise _missing_release_error(data_dir)
    for batch_ids in batched(release_ids, batch_size):
        yield list(
            map(
                Release.from_row,
                releases_df.filter(F.col("release_id").isin(*batch_ids)).collect(),
            )
        )
