"""CLI entry point for ``python -m roadgauge`` and ``spark-submit``."""

from roadgauge.cli import main

if __name__ == "__main__":
    main()
