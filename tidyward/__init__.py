"""Profile, clean, join, featurise and validate dirty hospital records with Spark."""

__version__ = "0.1.0"
