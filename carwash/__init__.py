"""carwash: curation, profiling and prediction jobs for a car-dealership data lake, on Spark.

The package turns raw vehicle registrations, a customer file, a prospect list, a vehicle catalogue
and CO2 emission ratings into curated tables and category predictions.

Layout:

* ``functions`` -- column expressions (text cleaning, amount parsing, rule labelling, hashing)
  and the domain constants they are parameterised with.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks (cleaning, imputation,
  deduplication, fuzzy matching, profiling, features, models).
* ``sources`` -- readers and writers: typed CSV and JSON scans, catalog tables, landing jobs.
* ``plans`` -- the jobs themselves; each public job takes ``(spark, data_dir)`` and returns a
  DataFrame.
* ``streaming`` -- Structured Streaming versions of the registration jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
