"""SQL serving of the silver and gold layers.

The layers are registered as temporary views ``silver`` and ``gold``; the
dashboard query takes its parameters as bound values (named parameter
markers), never pasted into the text, so a quote in an ad id cannot change
the query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# Per-ad impressions, clicks and CTR over an inclusive date range, optionally one ad.
AD_RANGE_SQL = """
SELECT ad_id,
       CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(clicks) AS BIGINT) AS clicks,
       try_divide(CAST(SUM(clicks) AS DOUBLE), CAST(SUM(impressions) AS DOUBLE)) AS ctr
FROM gold
WHERE (:date_from IS NULL OR event_date >= :date_from)
  AND (:date_to IS NULL OR event_date <= :date_to)
  AND (:ad_id IS NULL OR ad_id = :ad_id)
GROUP BY ad_id
"""


def register_views(silver: DataFrame, gold: DataFrame) -> None:
    """Make the layers usable by name from SQL in this session."""
    silver.createOrReplaceTempView("silver")
    gold.createOrReplaceTempView("gold")


def ad_range_report(
    spark: SparkSession,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    ad_id: str | None = None,
) -> DataFrame:
    """The dashboard query over the registered ``gold`` view.

    A missing date leaves that end of the range open and no ad id means
    all ads; every parameter is bound as a literal.
    """
    args = {
        "date_from": date_from,
        "date_to": date_to,
        "ad_id": ad_id,
    }
    return spark.sql(AD_RANGE_SQL, args=args)
