"""Product-lifecycle analytics on Spark, from raw exports to funnels, experiments and revenue."""

__version__ = "0.1.0"
