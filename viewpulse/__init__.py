"""viewpulse: video-engagement analytics on Spark.

Typed catalogs from saved API responses and pulls, growth reports over pull
series, genre-labelled search, a versioned catalog store, streaming jobs and
regressions of final views. See ``viewpulse.plans`` for the jobs.
"""

__version__ = "0.1.0"
