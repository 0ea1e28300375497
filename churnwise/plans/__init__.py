"""Jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of the warehouse's Parquet tables.  Jobs that
write (exports, audit tables, models, stream sinks) write under the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""
