"""Entry point for ``python -m thermopeak`` and ``spark-submit``."""

from thermopeak.cli import main

main()
