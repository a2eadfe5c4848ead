"""CLI entry point for ``python -m graphlift`` and spark-submit."""

from graphlift.cli import main

main()
