"""farebox: loading and analysing transit open-data feeds on Spark.

The package reads paged JSON feeds of hourly ridership and station coverage,
types and validates their text, loads keyed tables with skip-on-conflict or
upsert semantics in batch or incrementally, and maintains the stored daily
ridership aggregate by each station complex's historical status and cellular
coverage.  Every job is a DataFrame plan; see the README for the catalogue.
"""

__version__ = "0.1.0"
