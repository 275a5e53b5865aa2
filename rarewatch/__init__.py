"""rarewatch: rare-event (fraud) classification on Spark DataFrames.

The package cleans a transaction feed and a model-score log, profiles the
clean table, makes reproducible stratified splits, rebalances training rows,
trains and tunes `pyspark.ml` classifiers, and turns scores into alert
decisions with precision-recall curves, threshold sweeps and money lost.

Layout:
  sources/    declared schemas, table readers and writers, the model registry
  functions/  column expressions (portable hash, money) and small numeric helpers
  operators/  DataFrame -> DataFrame operators (cleaning, profiling, splits,
              metrics, thresholds, cost, features, neighbours, rebalancing, trials)
  plans/      models, cross-validation, searches and end-to-end jobs
  streaming/  Structured Streaming jobs that keep tables current
"""

__version__ = "0.1.0"
