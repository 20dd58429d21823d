"""Named queries and jobs over a folder of landed tables.

Every function here takes ``(spark, root, **params)``: ``root`` is the folder
holding ``chat_topic``, ``chat_log``, ``stream_polls`` and ``live_snapshots``
as Parquet.  Each returns a DataFrame; nothing is collected to the driver.
"""
