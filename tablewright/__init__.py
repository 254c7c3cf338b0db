"""tablewright: cleaning and reporting jobs for tabular data, built on Spark.

The package is organised as

* ``sources``   - declared schemas and readers for the input tables,
* ``functions`` - column expressions shared by the jobs (text parsing,
  percentages, rounding, name formatting),
* ``operators`` - reusable DataFrame -> DataFrame steps (latest row per key,
  first row per group, exact rank statistics, group extremes, layout writes,
  versioned merges),
* ``plans``     - the four workloads: epidemic time series, property-sale
  cleaning, film-rental reporting and airline operations,
* ``streaming`` - incremental loads and streaming aggregates,
* ``catalog``   - every job by name; ``python -m tablewright`` lists and runs them.
"""

__version__ = "0.1.0"
