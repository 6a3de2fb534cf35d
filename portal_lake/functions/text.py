"""Tokenize free text and parse WKT points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{N}]+"
_COORDINATE = r"(-?[0-9]+(?:\.[0-9]+)?)"
_POINT = rf"\APOINT \({_COORDINATE} {_COORDINATE}\)\z"


def words(*texts: Column | str) -> Column:
    """Split strings or string arrays into lowercase alphanumeric tokens, ignoring nulls."""
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *texts)), F.lit(_WORD), 0)


def parse_point(text: Column) -> Column:
    """Parse ``POINT (lon lat)`` into ``struct<lon, lat>``, returning null if malformed or out of range."""
    lon, lat = (
        F.regexp_extract(text, _POINT, group).try_cast("double") for group in (1, 2)
    )
    is_valid = text.rlike(_POINT) & (F.abs(lon) <= 180) & (F.abs(lat) <= 90)
    return F.when(is_valid, F.struct(lon.alias("lon"), lat.alias("lat")))
