"""courtlens: per-judge court outcome analytics on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters into the scans, prune columns and
plan shuffles.  Jobs that read a folder of tables take ``(spark, root)``.
"""

__all__ = ["session", "rules", "sources", "functions", "operators", "plans", "streaming"]
