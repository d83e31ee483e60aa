"""storepulse: real-time shop analytics on Spark.

From app logs and the shop database's change log it computes daily active
devices and order revenue by hour, flags coupon abuse over sliding windows,
joins orders, order lines and buyers into a searchable sales table, and
answers dashboard and keyword-search requests.  Every job is a DataFrame plan
shared by batch and Structured Streaming runs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
