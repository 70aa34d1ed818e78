"""Great-circle distance (haversine on a sphere)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3961
KM_PER_MILE = 1.60934


def haversine(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Distance between two points given in degrees, in miles ('mi') or km ('km')."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    la1, lo1, la2, lo2 = (F.radians(F.col(c) if isinstance(c, str) else c)
                          for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles
