"""chatpulse: live-stream chat and audience analytics on Spark.

The package turns landed chat records, raw chat-collector lines and
"most-watched streams" poll responses into chat facts, viewer snapshots,
minute/hour/day rollups, dashboard series, leaderboards, tracked-channel
membership and spam flags.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so it
composes with ``df.transform`` and runs unchanged on a laptop or a cluster.

Layout:

* ``chatpulse.sources``   - declared schemas, table readers, stream sources and sinks
* ``chatpulse.functions`` - column expressions (time buckets, payload codec, IRC patterns)
* ``chatpulse.operators`` - DataFrame operators (decode, rollups, snapshots, membership,
  series, leaderboards, engagement, moderation)
* ``chatpulse.plans``     - named queries and batch jobs over a folder of tables
* ``chatpulse.streaming`` - Structured Streaming jobs (archive, running counts, spam)
"""

__version__ = "0.3.0"
