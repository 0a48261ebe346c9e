"""solwind: Spark-native analytics for hourly solar and wind site telemetry.

The package is a set of lazy ``DataFrame -> DataFrame`` building blocks:

* ``sources``   - declared-schema readers, the clean-readings ingest, correction
  merges, manifests, JSON reports and model tables.
* ``functions`` - column expressions (rounding, clipping, calendar parts,
  power curves, repeatable hash draws).
* ``operators`` - windows, joins, aggregates, splits, fault injection, the
  isolation forest and the recurrent forecaster.
* ``plans``     - end-to-end jobs composed from operators (preprocessing,
  descriptive report, detection, forecasting experiment).
* ``streaming`` - Structured Streaming ingest and scoring.
"""

__version__ = "0.1.0"
