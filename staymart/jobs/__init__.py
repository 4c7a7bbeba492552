"""Named jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``
(listings, calendar, amenities_changelog and, for incremental jobs,
calendar_delta). Jobs that store tables write under the session's shared
folder (``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""
