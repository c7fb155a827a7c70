"""Named reports: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per input (``bid_log.parquet``, ...).

- ``bids``: reports over the raw bid log (rollups, spend, quality, quantiles).
- ``adlogs``: reports over the request, click, impression and event logs.
- ``funnel``: the deal explosion of the request funnel and its reports.
- ``privacy``: access requests matched against devices and logs.
- ``files``: notifications, file manifests and ledgers.
- ``runs``: the batch jobs and streams, run into a fresh folder and read back.
- ``sql_snippets``: the shared pieces of the DuckDB reference SQL.
"""
