"""cohortkit: Spark-native analytics for cohort studies and longitudinal records.

The package is a set of plain functions that take and return Spark
``DataFrame`` or ``Column`` objects:

* ``cohortkit.sources``   - reading raw extracts (Parquet, CSV, SAS) and writing CSV.
* ``cohortkit.functions`` - column expressions: lenient text-to-date and
  text-to-number parsing, blank cleaning, three-valued flags, age.
* ``cohortkit.operators`` - table operators: key-preserving joins, per-group
  latest/earliest picks, as-of matching, reshaping, summaries, correlation,
  histograms and data-quality flags.
* ``cohortkit.plans``     - the trial analyses composed from those operators;
  each public job takes ``(spark, data_dir)`` and returns a DataFrame.
* ``cohortkit.streaming`` - continuous, restartable ingest of form entries.
"""

__version__ = "0.1.0"
