"""basketlens: customer-behaviour analytics over grocery order data, built on Spark.

The library turns an orders feed, its order lines and a product catalogue into
retention, survival and hazard tables, per-user feature tables, behavioural
segments, basket and time-of-day distributions, lifetime-value proxies,
product affinity and recommendation tables, approximate sketches, simple
models and streaming dashboard tiles.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
