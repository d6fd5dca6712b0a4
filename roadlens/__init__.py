"""Road-collision analytics on Apache Spark.

The package loads crash-record extracts (vehicle units, the people in them, their charges and
damaged property), answers fixed reports about fatalities, injuries, hit-and-runs, alcohol,
speeding and insurance, profiles data quality, and keeps a resumable status table for report
batches.  Every function is a lazy DataFrame transformation; jobs in :mod:`roadlens.jobs` wire
them to inputs and outputs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
