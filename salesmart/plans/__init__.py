"""Named queries and end-to-end jobs, each a function of ``(spark, folder)``.

``folder`` holds the stored tables as ``<name>.parquet``; jobs that publish
tables write under the session's shared checkpoint folder unless given an
explicit target.
"""
