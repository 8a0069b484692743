"""CLI entry point for ``python -m shelfweek`` and ``spark-submit``."""

from shelfweek.cli import main

if __name__ == "__main__":
    main()
