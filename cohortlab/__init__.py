"""cohortlab: explore, profile and classify labelled cardiac screening tables on Spark."""

__version__ = "0.1.0"
