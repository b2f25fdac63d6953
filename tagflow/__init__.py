"""tagflow: toll-road customer retention analytics on Spark.

Turns monthly customer usage extracts into tables for retention modelling:
a customer-month panel, per-customer summaries and bands, seasonally adjusted
growth trends, next-month retention labels, a reproducible train/test split
and the list of customer segments, plus data-quality, incremental, streaming
and approximate variants of those jobs.
"""

__version__ = "0.1.0"
