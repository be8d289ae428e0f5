"""Entry point for `python -m airstrata` and spark-submit."""

from airstrata.cli import main

main()
