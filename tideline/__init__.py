"""tideline: forecasting and monitoring of many daily cash-flow series on Spark.

Operators are plain functions from DataFrames to DataFrames.  Every operator
takes the key columns that identify a series, so one job handles a whole panel
of series at once; an empty key list is a single series.
"""

__version__ = "0.1.0"
