"""tillroll: customer-lifecycle and revenue analytics on Spark.

The library turns raw invoice lines into an auditable set of clean tables
(transactions, orders, customers) and answers the standard commercial questions
over them as lazy DataFrame plans: KPIs, revenue over time, acquisition and
retention, RFM segmentation, product and country performance, dashboard
roll-ups, feed ingestion and a few statistical models.
"""

from tillroll.config import Config

__all__ = ["Config"]
