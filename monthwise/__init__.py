"""monthwise: entity-by-month panel analytics and rare-event prediction on Spark.

The library works on a panel: one row per entity (a bank client) per month, with
activity measures and a rare binary label (a credit application).  Everything is
expressed with DataFrames, Spark SQL functions, Spark ML and Structured Streaming:

- ``monthwise.sources``   reading, conforming, cleaning and writing panel tables,
  scoring requests and the experiment-tracker log.
- ``monthwise.functions`` column expressions: scalar features, text parsing and
  statistical formulas.
- ``monthwise.operators`` DataFrame -> DataFrame building blocks: window
  features, profiling, joins, imputation, reshaping, sampling, drift and metrics.
- ``monthwise.ml``        model fitting: tree ensembles, boosting, calibration,
  isolation forest, k-Shape clustering, mixed logit, sequence model.
- ``monthwise.plans``     end-to-end recipes: the feature table, training, scoring.
- ``monthwise.streaming`` continuous scoring and request monitoring.
- ``monthwise.jobs``      one function per named job, taking ``(spark, data_dir)``.
"""

from monthwise.spec import PanelSpec, CREDIT_PANEL

__all__ = ["PanelSpec", "CREDIT_PANEL"]
