"""retail_mart: an e-commerce analytics warehouse built on Spark DataFrames.

Layers, in the order a build runs them:

* ``sources``   - read the seven shop source tables; versioned, atomically committed table storage.
* ``operators`` - bounded ingestion slices, staging (rename, future-row filter, personal-data
  minimisation), the costed order-line join, the order-line fact, data tests and audits.
* ``functions`` - reusable ``Column`` expressions: UTC dates, exact money sums, fact measures and
  the metric dictionary.
* ``plans``     - end-to-end jobs (ingestion runs, the warehouse build, reports, analyses, models),
  each a function of ``(spark, source_root)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of ingestion, staging and the fact.
"""

from retail_mart.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF

__all__ = ["DEFAULT_AS_OF", "DEFAULT_CUTOFF"]
