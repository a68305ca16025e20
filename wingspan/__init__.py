"""wingspan: flight-delay analytics and prediction jobs on Apache Spark.

Every public job is a function that takes a SparkSession (and, for the
table-bound jobs, the folder holding the input tables) and returns a lazy
DataFrame. Nothing is collected to the driver except model-sized results.
"""

__version__ = "0.1.0"
