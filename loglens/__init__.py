"""loglens: Spark-native analytics for text corpora, web and CDN logs, follower
graphs and keyed tables.

Every job is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans it and it runs unchanged from a laptop
to a cluster. Sub-packages:

* ``sources``   -- reading and writing tables, text files and JDBC databases
* ``functions`` -- column expressions: tokens, URLs, IPv4 addresses, records
* ``operators`` -- reusable relational building blocks (ranking, range join,
  layout, graph iteration, sketches)
* ``plans``     -- the end-to-end jobs over the stored tables
* ``streaming`` -- incremental, checkpointed versions of the jobs
"""

__version__ = "0.1.0"
