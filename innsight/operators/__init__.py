"""DataFrame operators: each takes and returns DataFrames and stays lazy.

The few that look at data while building the plan say so in their docstrings: the row-count
check before a broadcast (``joins.small_side``), the row count that numbers a preview's tail
(``reports.preview``) and the emptiness check before a fit (``forecast.fit_forecaster``).
"""
