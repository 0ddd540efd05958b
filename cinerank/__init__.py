"""cinerank: rating analytics and collaborative-filtering recommendations on Spark.

The package is organised by role:

* ``sources``    -- reading and writing tables, delimited text, JDBC and versioned snapshots.
* ``functions``  -- column expressions shared by many jobs (usable ratings, splits, stamps, labels).
* ``operators``  -- DataFrame-to-DataFrame building blocks (ratings, titles, forms, accounts,
                    catalog, paging, scoring, model fitting).
* ``plans``      -- whole jobs that read a folder of tables and return a result DataFrame.
* ``streaming``  -- the Structured Streaming job that keeps personal ratings current.
"""

__version__ = "0.1.0"
