"""Retail demand forecasting and inventory risk on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``models`` the fitted
forecasters. ``sources`` reads and writes tables. ``plans`` and ``streaming`` combine them into jobs.
"""

__version__ = "0.1.0"
