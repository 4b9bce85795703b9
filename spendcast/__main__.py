"""CLI entry point; also the application script for ``spark-submit``."""

from spendcast.cli import main

if __name__ == "__main__":
    main()
