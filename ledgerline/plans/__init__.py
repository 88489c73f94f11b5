"""Jobs: functions of ``(spark, base_dir)`` that read the ledger tables under
``base_dir`` and return (and where the job demands it, write) a result."""
