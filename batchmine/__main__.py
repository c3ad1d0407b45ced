"""CLI entry point for ``python -m batchmine`` and ``spark-submit``."""

from batchmine.cli import main

if __name__ == "__main__":
    main()
