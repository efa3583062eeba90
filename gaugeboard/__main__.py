"""CLI entry point for ``python -m gaugeboard`` and ``spark-submit``."""

from gaugeboard.cli import main

if __name__ == "__main__":
    main()
