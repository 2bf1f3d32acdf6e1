"""courtflow: basketball play-by-play analytics on Spark.

Raw game logs and event feeds go in; cleaned events with score and clock, the
ten players on court at every play, per-player stints and minute buckets, and
fatigue and lineup analyses come out.  Every operator is a function from
DataFrames to a DataFrame, so whole leagues and seasons run as one Spark job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
