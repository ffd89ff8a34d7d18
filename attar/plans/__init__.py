"""Ready-to-run jobs: each takes ``(spark, table_root)`` and returns a DataFrame.

``table_root`` is the folder holding the shop's tables as ``<name>.parquet``.
Jobs that must persist something (snapshots, models, side outputs) write it
under :func:`attar.session.output_root` and still return their main result.
"""
