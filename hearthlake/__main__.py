"""Entry point for `python -m hearthlake` and for spark-submit."""

from hearthlake.cli import main

main()
