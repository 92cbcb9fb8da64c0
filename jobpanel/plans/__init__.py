"""Batch jobs. Each reads from a store, applies operators, and writes tables or publishes outputs.

Every job can be interrupted at any point and safely rerun with the same arguments.
"""
