"""fleetlens: fleet scoring, segmentation and driver-route assignment on Spark.

Every public operator is a DataFrame-in, DataFrame-out function, so jobs compose
with ``DataFrame.transform`` and leave physical planning to Catalyst and AQE.
"""

__version__ = "0.1.0"
