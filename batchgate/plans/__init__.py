"""Complete jobs: each reads the tables under a folder and returns its result.

Every job function has the signature ``(spark, root) -> DataFrame`` where
`root` is the folder holding ``lot_status.parquet``, ``spc_results.parquet``,
``ncn_results.parquet``, ``cpv_results.parquet`` and ``lot_reports.parquet``.
"""
