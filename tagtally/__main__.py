"""CLI entry point for ``python -m tagtally`` and spark-submit."""

from tagtally.cli import main

main()
