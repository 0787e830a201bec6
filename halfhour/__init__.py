"""halfhour: PySpark jobs for revisable half-hourly electricity data.

Stored publisher responses (JSON snapshots) are unpacked onto a UTC half-hour timeline, checked against
declared contracts, resolved to their newest known values in batch or streaming, and turned into marts and
feed profiles. See ``halfhour.jobs`` for the runnable jobs and the README for an overview.
"""
