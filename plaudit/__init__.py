"""Plaudit prepares labelled reviews and trains sentiment classifiers on Spark."""

__version__ = "0.1.0"
