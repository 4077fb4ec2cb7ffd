"""Hospital cohort building and survival analysis on Spark."""

__version__ = "0.1.0"
