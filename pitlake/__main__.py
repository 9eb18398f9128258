"""CLI entry point for ``python -m pitlake`` and spark-submit."""

from pitlake.cli import main

if __name__ == "__main__":
    main()
