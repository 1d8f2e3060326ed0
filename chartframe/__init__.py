"""chartframe: chart-ready data and column profiles from large tables, on Spark.

The package turns tables into the numbers behind charts (counts, shares, bins,
quartiles, densities, correlations), profiles every column of a table, reads
uploaded files held as bytes in a table, and cleans tables of stored chart specs
and language-model replies. Everything is a DataFrame transformation, so Spark
plans, distributes and scales the work.

Subpackages:

* ``functions``  - column expressions shared by the operators (missing values,
  finiteness, text and JSON cleaning).
* ``sources``    - readers and writers: tables by extension, uploaded file bytes,
  Feather folders, CSV and JSON Lines sinks.
* ``operators``  - single-step table operators: projection, missing-value
  handling, aggregation, exact and approximate quantiles, ordering, dedupe,
  keyed merges.
* ``plans``      - composite plans: chart specs, chart statistics, profiles,
  reply and spec audits, the file registry.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
* ``jobs``       - ready-made jobs over the service tables, each a function of
  ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
