"""I/O for the table store, published outputs and CSV imports.

This package never overwrites files or deletes files written by another job. New data is written to a new directory
and becomes visible once a small commit record references it, so an interrupted job leaves existing data intact.
"""
