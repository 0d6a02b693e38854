"""Event analytics on Spark.

Batch and streaming DataFrame operators for shop event feeds: trending items and
pages over sliding windows, page-view and visitor counts, marketing and ad
statistics, click-fraud capping, failed-login detection, order timeouts, payment
reconciliation, late-data handling and linear forecasting.

Layout:

- ``sources``: feed loaders, text readers with quarantine, table sinks.
- ``functions``: column expressions (time, hashing, text).
- ``operators``: DataFrame -> DataFrame building blocks, one module per domain.
- ``plans``: end-to-end jobs over a folder of feed tables, and their reference SQL.
- ``streaming``: Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
