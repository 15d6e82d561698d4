"""crease: ball-by-ball cricket analytics on Apache Spark.

Loads players, teams, matches, line-ups and deliveries, resolves re-sent and
corrected deliveries, and computes season and career batting and bowling
figures, team records, data-quality reports, approximate summaries, graph
measures, streaming totals and simple models as lazy DataFrames.
"""

__version__ = "0.1.0"
