"""Straight-line distance between two positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of central angle on the sphere used for distances.
KM_PER_DEGREE = 111.045


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines, cosine capped at 1, in km at 2 dp; NULL if any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    cos_angle = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    km = F.round(F.lit(KM_PER_DEGREE) * F.degrees(F.acos(F.least(F.lit(1.0), cos_angle))), 2)
    any_null = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(any_null, F.lit(None).cast("double")).otherwise(km)
