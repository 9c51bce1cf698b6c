"""millrace: warehouse jobs on Spark.

Five areas of everyday data work, each expressed as DataFrame operators that
Catalyst can optimise end to end:

* revenue   -- local-time daily revenue, alerts and charge hygiene
* invoices  -- the invoice mart with document-level coupons, and reports on it
* incremental -- high-watermark loads through a dated JSON archive
* credit    -- feature records from XML credit-report files
* rentals   -- disc returns, losses, allowances and queue fulfilment

``millrace.plans`` holds ready-made jobs that read a folder of Parquet tables;
``millrace.operators`` holds the reusable DataFrame -> DataFrame building blocks.
"""

__version__ = "0.1.0"
