"""lifecart: customer-lifecycle analytics for marketplace order data on Apache Spark.

The library turns raw order, item, payment, review and catalogue tables into
order and customer marts, segments, cohort retention, delivery-experience
statistics, a 90-day repeat-purchase study, campaign lists and reconciliation
checks.  Every step is a lazy Spark DataFrame plan.
"""

__version__ = "0.1.0"
