"""reelrank: ratings, catalog and recommendation jobs on Spark DataFrames.

Layout:
  sources/    typed readers and writers for tables, CSV exports, factor files and models
  functions/  column expressions (title parsing, rating rules, vector text, dot products)
  operators/  DataFrame -> DataFrame building blocks (catalog, ratings, users, factors,
              scoring, model)
  plans/      complete jobs over a folder of tables, one function per job
  streaming/  Structured Streaming jobs that keep derived tables current
"""

__all__ = ["session"]
