"""CLI entry point for `python -m chainloom` and `spark-submit`."""

from chainloom.cli import main

if __name__ == "__main__":
    main()
