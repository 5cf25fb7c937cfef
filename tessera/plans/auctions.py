"""Auction reports over ``bids``, in which a bid may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def auction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bids, bidders and closing price per auction and item, and a total row without auction and item."""
    bids = read_table(spark, root, "bids", ["bid_id", "auction_id", "item", "bidder", "price"]).distinct()
    return bids.groupingSets([["auction_id", "item"], []], "auction_id", "item").agg(
        F.countDistinct("auction_id").alias("auctions"), F.countDistinct("bidder").alias("bidders"),
        F.count("*").alias("bids"), F.max("price").alias("top_price"))


# --- reference SQL ------------------------------------------------------------------

AUCTION_SUMMARY_SQL = """
SELECT auction_id, item, COUNT(DISTINCT auction_id) AS auctions, COUNT(DISTINCT bidder) AS bidders, COUNT(*) AS bids,
       MAX(price) AS top_price
FROM (SELECT DISTINCT bid_id, auction_id, item, bidder, price FROM bids) b
GROUP BY GROUPING SETS ((auction_id, item), ())
"""
