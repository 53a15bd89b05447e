"""Rating analytics on Spark: profile a ratings table, fit predictors and compare their errors."""

__version__ = "0.1.0"
