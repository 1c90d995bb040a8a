"""Runnable jobs and reports.

Every public function here takes ``(spark, data_dir)``: ``data_dir`` is the
folder holding the project's tables as ``<name>.parquet`` (``log_documents``,
``log_landing``, ``ip_ranges``, ``enriched_logs``).  Reports return a lazy
DataFrame.  Jobs that change tables work on copies in a fresh folder under
the cluster's checkpoint folder and return the changed table.
"""
