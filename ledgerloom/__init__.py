"""Spark-native loading, versioning and scoring of tabular data.

Subpackages:

* ``sources``   -- reading landed files, lines and catalog tables
* ``sinks``     -- partitioned appends, overwrites and CSV/Parquet exports
* ``functions`` -- column expressions (CSV fields, fingerprints, tokens, JSON)
* ``operators`` -- reusable DataFrame operators (change detection, prefix sums,
  size-checked broadcast, heavy hitters)
* ``plans``     -- the jobs: vault load, landing audits, lake loads, classifier,
  text generation and token audit
* ``streaming`` -- Structured Streaming versions of the loads and audits
"""

__version__ = "0.1.0"
