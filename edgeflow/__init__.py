"""edgeflow: connection-network analytics on Spark DataFrames.

Edge events (JSON messages naming two users) are counted per ordered user pair
and per 10-second arrival window into a partitioned connection log. The log
answers lookups for one user or for all users at once: ranked connections,
connection counts, response documents, ego graphs, two-hop neighbourhoods and
property-filtered subgraphs.

Layout:

- ``functions``: column expressions (payload decoding and parsing, encoding,
  request-id validation, property text forms).
- ``operators``: DataFrame-to-DataFrame transforms.
- ``sources`` and ``sinks``: reading and writing tables, topics and folders.
- ``streaming``: Structured Streaming jobs built on the same transforms.
- ``plans``: complete jobs over a folder of tables, one per named query.
"""

__version__ = "0.1.0"
