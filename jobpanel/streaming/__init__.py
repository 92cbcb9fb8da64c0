"""Structured Streaming jobs that read from a capture landing directory or a store table.

No job sets a watermark, so late data is never dropped. By default, a job processes all data that has arrived
since its last run and then stops. If an ``interval`` is set, it keeps polling a plain directory.
"""
