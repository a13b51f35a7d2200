"""Array expressions that run in time linear in the array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROTATION_BITS = 13


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may inline a plain column into a lambda, where it would be recomputed for every element.
    """
    return F.transform(F.array(value), body)[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return F.transform(array, lambda _, index: index)


def _update_rolling_hash(state: Column, entering: Column) -> Column:
    rotated = F.shiftleft(state, _ROTATION_BITS).bitwiseOR(
        F.shiftrightunsigned(state, 64 - _ROTATION_BITS)
    )
    return F.coalesce(rotated.bitwiseXOR(entering), state)


def rolling_hashes(items: Column, window_size: int) -> Column:
    """Compute the cyclic polynomial hash of each sliding window of ``window_size`` items, in order.

    All windows are updated together, with one array pass per step. An array shorter than ``window_size``
    produces a single hash of all its items, and an empty array produces no hashes.
    """

    def hash_windows(item_hashes: Column) -> Column:
        n_windows = F.greatest(F.size(item_hashes) - (window_size - 1), F.lit(1))
        window_hashes = F.slice(item_hashes, 1, n_windows)
        for step in range(1, window_size):
            window_hashes = F.zip_with(
                window_hashes,
                F.slice(item_hashes, step + 1, n_windows),
                _update_rolling_hash,
            )
        return window_hashes

    return bind_once(F.transform(items, lambda item: F.xxhash64(item)), hash_windows)
