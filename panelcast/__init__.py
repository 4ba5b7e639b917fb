"""panelcast: regional panel analytics on Spark.

The library cleans daily case counts and station weather readings, joins
them by region and day, rolls them up into a monthly panel of cases per
100,000 people of a projected population, and profiles, encodes, models
and forecasts that panel.  Every operator is a plain function from
``DataFrame`` to ``DataFrame`` whose heavy work runs on Spark.

Subpackages:

* ``sources``   – readers with declared schemas and writers for the raw
  and derived tables.
* ``functions`` – column expressions (text, numbers, dates, growth,
  hashing, distribution functions).
* ``operators`` – reusable table operators: joins, aggregates, fills,
  global ordering, profiling, features, regression, forests, clustering.
* ``plans``     – the jobs built from those operators: cleaning, the
  monthly panel, model training and the stage runner.
* ``streaming`` – incremental versions of the case cleaning and the panel.
* ``jobs``      – one function per named report, taking a session and the
  folder that holds the raw tables.
"""

__version__ = "0.1.0"
