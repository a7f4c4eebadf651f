"""kvartal: property-listing analytics on Spark.

Turns fetched classified-ad pages into listing records, ingests them without
duplicates, profiles and cleans them, loads a star schema and computes market
statistics. Every job is a DataFrame (or Structured Streaming) plan.
"""

__version__ = "0.1.0"
