"""Shared test utilities: synthetic tables and pages, brute-force reference implementations and comparison helpers."""
