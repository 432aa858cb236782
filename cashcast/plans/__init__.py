"""End-to-end jobs.

Each job takes ``(spark, source_dir)``: the session and the folder holding the
raw tables as ``<table>.parquet``.  Jobs that keep a table write it below the
shared checkpoint folder (see :mod:`cashcast.sources.sinks`) and return the
stored rows; the others return a lazy DataFrame.
"""
