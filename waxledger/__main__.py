"""Command-line entry point for ``python -m waxledger`` and ``spark-submit``."""

from waxledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
