"""A newsroom data lake on Spark.

Turns a TV newsroom's relational records (stories, staff, cities, desks and
story types, plus a change feed and raw landing files) into curated tables and
reports, using DataFrame, Spark SQL and Structured Streaming features.

Layout:

* ``sources``   readers and writers: tables, CSV zones, JDBC, catalog.
* ``functions`` column expressions: location cleaning, text keys, dates.
* ``operators`` reusable DataFrame steps: star joins, ranking, dedupe,
  ordinals, connected components, sessions.
* ``plans``     the jobs: each takes a SparkSession and the folder holding the
  source tables and returns a DataFrame.
* ``streaming`` long-running jobs over arriving changes and landing files.
* ``cli``       command-line entry for jobs submitted with their locations.
"""

__version__ = "0.1.0"
