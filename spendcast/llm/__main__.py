"""Command-line interface: ``python -m spendcast.llm <query> <data_dir> [options]``."""

from spendcast.cli import main
from spendcast.llm import queries

if __name__ == "__main__":
    main([queries])
