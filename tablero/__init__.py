"""tablero: monthly KPI reporting for field programs, as Spark DataFrame jobs.

Hand-filled monthly sheets (every cell a string) are typed and validated,
rolled up by month and territory, scored against targets, and combined into
cross-program snapshots, alerts, rankings and data-quality tables.
"""
