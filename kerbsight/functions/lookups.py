"""Small lookup tables as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def look_up(key: Column, mapping: Mapping[str, object]) -> Column:
    """Return the literal or column for `key` in `mapping`, or null if the key is not found."""
    return F.coalesce(
        *(F.when(key == name, F.lit(value)) for name, value in mapping.items())
    )
