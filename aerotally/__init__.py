"""Aviation reference-data analytics on Spark.

Loads delivered airports, runways and countries CSV feeds into typed tables,
ranks countries by airport count, finds each country's longest and shortest
runways, checks the results and publishes them as Spark views and tables.
The building blocks in ``aerotally.operators`` (per-group extremes, rank
bands with ties, skew-safe row numbering, data-quality checks) are plain
DataFrame functions that work on any table.
"""

__version__ = "0.1.0"
