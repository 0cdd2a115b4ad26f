"""Ready-to-run jobs. Each job takes a session and a folder of Parquet tables and returns a DataFrame.

The jobs compose the operators of ``innsight.operators``; those that must persist a table write it
below the session's shared checkpoint folder (see ``innsight.session``).
"""
