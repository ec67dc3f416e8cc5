"""fleetpulse: outage reporting for a fleet of clinic media-player screens, on Spark.

The library turns a daily feed of failing devices, plus inventory, clinic and ticket
tables, into case lifecycles (when each outage opens and closes), day-by-day backlog
roll-forwards, failure rates against the installed base, a current-day snapshot and a
reconciliation of closed tickets with device records.

Layout:

- ``sources``    declared schemas, table readers, report views and stored tables
- ``functions``  small column helpers (day arithmetic, labels, bands)
- ``operators``  DataFrame -> DataFrame building blocks; no file access, no clock
- ``plans``      jobs of ``(spark, root)`` that read the tables and run the operators
- ``streaming``  incremental and streaming maintenance of the flagged feed
"""

__version__ = "0.1.0"
