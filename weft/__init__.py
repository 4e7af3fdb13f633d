"""weft: text preparation and machine learning jobs on Spark DataFrames.

Sub-packages:

* ``sources``   -- parse line files (LIBSVM, dense vectors, ratings, edges, scores,
  delimited text) into typed tables, with malformed lines set aside; write text sinks.
* ``functions`` -- column expressions shared by many jobs (token splitting, text
  rendering of doubles, sparse vectors, global ranks and running sums).
* ``operators`` -- the jobs themselves: table operators, text features, classifiers,
  regressors, clustering, recommendation, PageRank and binary evaluation.
* ``plans``     -- end-to-end jobs over a folder of input tables, one function per job.
* ``streaming`` -- incremental versions of word counting and rating ingestion.
"""

__version__ = "0.1.0"
