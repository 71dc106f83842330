"""tillscope: customer lifecycle analytics for invoice-line data on Spark.

Raw invoice-line extracts go in; Spark jobs profile them, clean and flag them,
model them as a star schema with line, order and customer reporting tables, and
compute product, repeat-purchase, cohort, segmentation, churn, forecast,
statistical-test and customer-lifetime-value results. Every job is a set of
DataFrame transformations, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
