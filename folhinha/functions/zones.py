"""Lookup table for validating time zone names in input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, str_to_map

# IANA names missing from Java's available zone IDs, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "-05:00",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def iana_zones(spark: SparkSession) -> DataFrame:
    """Return the roughly 600 IANA names (``time_zone``), each with its ``zone_id`` for conversions.

    Spark's conversions fail on unknown names and accept non-IANA values such as ``+03:00`` or
    ``PST``, so input names are validated against this table first.
    """
    java = spark._jvm.java
    available_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones = _ZONE_ALIASES | {
        name: name for name in available_ids if not name.startswith("SystemV/")
    }
    pairs = lit(
        ",".join(f"{name}={zone_id}" for name, zone_id in sorted(zones.items()))
    )
    return spark.range(1, numPartitions=1).select(
        explode(str_to_map(pairs, lit(","), lit("="))).alias("time_zone", "zone_id")
    )
