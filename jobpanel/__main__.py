"""Entry point for ``python -m jobpanel`` and ``spark-submit``."""

from jobpanel.cli import main

main()
