"""epiflow: health-event analytics on Spark.

Batch reports, feature engineering, ingestion, streaming aggregates and
models over tables and streams of health events, written as DataFrame,
Structured Streaming and MLlib jobs.

Subpackages:

* ``functions``  -- column expressions (canonical text, time parsing,
  calendar parts, severity scores, seasonal bumps).
* ``sources``    -- readers and writers for the event tables, CSV history,
  delimited lines, topic records, the event store and predictions.
* ``operators``  -- DataFrame -> DataFrame building blocks (reports,
  windows, encodings, decoding and routing, metrics, splits).
* ``ml``         -- MLlib pipelines, tuning and the model registry.
* ``streaming``  -- Structured Streaming jobs over the topic records.
* ``plans``      -- end-to-end jobs: ``job(spark, data_dir) -> DataFrame``.
"""

__all__ = ["functions", "sources", "operators", "ml", "streaming", "plans"]
