"""Rating analytics on Spark: load, clean, split, profile, fit and evaluate
rating-prediction models over any large (user, item, rating) table."""

__version__ = "0.1.0"
