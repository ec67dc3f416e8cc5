"""Jobs of ``(spark, root)``: read the input tables under ``root`` and return a report.

Reference SQL stating what many of them return lives in ``plans/sql``."""
