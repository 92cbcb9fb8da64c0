"""Every result of the library as a function of a session and a data folder.

The data folder is a store or a plain folder of ``<table>.parquet``; captures are expected in its
``captures.parquet``. It is only read: a query that changes tables works on a clone in scratch space, and publishes
its outputs there. For other run dates and lasting outputs, call the jobs in ``plans`` and ``streaming``.
"""
