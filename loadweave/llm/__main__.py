"""CLI entry point for corpus queries: ``python -m loadweave.llm <query> <folder> [options]``."""

from loadweave.cli import main
from loadweave.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
