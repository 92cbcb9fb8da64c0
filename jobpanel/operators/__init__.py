"""DataFrame transformations. They take the run date as an argument and never read the system clock.

Data may be heavily skewed by subregion, sector, poster, employer, role or text. These keys are
pre-aggregated before a shuffle and joined with ``skew.salted_lookup_join``. Windows and collected lists are
limited to groups of bounded size, usually bounded by the date range: an advert has one row per pair of dates.
"""
