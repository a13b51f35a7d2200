"""Hash-based random numbers that are deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(key: str, purpose: str, seed: int) -> Column:
    """Hash the key column to a uniform value in the open interval (0, 1), independently for each ``purpose``."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(purpose), F.lit(seed), key), 12) + 0.5
    ) / 2.0**52
