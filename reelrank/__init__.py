"""reelrank: film-rating profiling, recommendation and page classification on Spark.

The package is a set of plain functions that take and return Spark DataFrames:

* ``reelrank.sources``   - typed readers and loaders for the rating service's tables
                           and the labelled page file, with quarantine side outputs.
* ``reelrank.functions`` - column expressions shared by many jobs (release years,
                           title terms, page-line parsing, vector arithmetic).
* ``reelrank.operators`` - the DataFrame-in, DataFrame-out building blocks: profiles,
                           current ratings, feature encoding, matrix factorisation,
                           blocked top-k scoring, classifiers, metrics, splits, sketches.
* ``reelrank.plans``     - end-to-end jobs that read a table folder and return a result.
* ``reelrank.streaming`` - Structured Streaming ingest and aggregation of rating deliveries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
