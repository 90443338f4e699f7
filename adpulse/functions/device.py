"""Device classification of the free-form ``device_os`` field."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import norm_lower


def device_class(device_os: Column) -> Column:
    """desktop, mobile, tablet, other or unknown; case and outer blanks ignored."""
    d = norm_lower(device_os)
    return (
        F.when(d.isNull() | (d == ""), "unknown")
        .when(d == "pc", "desktop")
        .when(d.isin("ios", "android"), "mobile")
        .when(d == "tablet", "tablet")
        .otherwise("other")
    )
