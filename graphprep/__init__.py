"""graphprep: prepare sharded property-graph text tables with Spark.

The package turns the raw lines of pipe-delimited edge, vertex and property
shard files into indexes, merged vertex rows, quality reports and graph
statistics. Every job is a DataFrame transformation of built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the scan and
plans the shuffles.

Layout:

* ``functions`` - column expressions (field splitting, shard names, dates).
* ``sources``   - readers for the dataset tables and for raw shard files.
* ``operators`` - reusable DataFrame-to-DataFrame steps (parse, reverse,
  symmetrize, order, collect, attach, graph iterations, sketches, sinks).
* ``plans``     - complete jobs over a dataset folder, one function each.
* ``streaming`` - Structured Streaming versions of the index and count jobs.
"""

__version__ = "0.1.0"
