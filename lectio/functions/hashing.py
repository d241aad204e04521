"""Reproducible pseudo-random numbers derived from a seed, a field name and a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform_from_key(seed: int, field: str, key: Column) -> Column:
    """A number in [0, 1): the first 8 hex digits of MD5(seed:field:key) over 2^32."""
    text = F.concat(F.lit(f"{int(seed)}:{field}:"), key)
    hex8 = F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint") / F.lit(TWO_POW_32)
