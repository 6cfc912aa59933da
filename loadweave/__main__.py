"""CLI entry point; can also be passed to spark-submit."""

from loadweave.cli import main

if __name__ == "__main__":
    main()
