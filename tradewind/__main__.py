"""CLI entry point for `python -m tradewind` and `spark-submit`."""

from tradewind.cli import main

if __name__ == "__main__":
    main()
