"""PySpark jobs for movie-rating and spatial analytics.

``functions`` provides column expressions, ``sources`` reads and writes data, ``operators`` transforms
DataFrames, ``streaming`` updates results incrementally, and ``plans`` composes them into jobs.
"""

__version__ = "0.1.0"
