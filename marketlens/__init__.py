"""Spark-native analytics for play-money prediction-market activity.

The package turns raw market exports (JSON arrays and newline-delimited JSON)
into typed tables, computes per-position profits and per-user churn features,
profiles them and fits churn models, all as DataFrame and MLlib jobs.

Layout:

* ``sources``   -- readers, ingest rules, JSON dump splitting, table sinks.
* ``functions`` -- column helpers (time arithmetic, exact quantiles) and the
  small driver-side statistics used on model-sized results.
* ``operators`` -- DataFrame-to-DataFrame building blocks (profits, cohort,
  features, profiles, models, incremental merges).
* ``streaming`` -- Structured Streaming jobs over the bet export.
* ``plans``     -- end-to-end jobs that read tables from a folder and return
  or write results.
"""

from marketlens.config import AS_OF_MS, DAY_MS, HORIZONS

__all__ = ["AS_OF_MS", "DAY_MS", "HORIZONS"]
