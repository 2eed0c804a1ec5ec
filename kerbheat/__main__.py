"""CLI entry point for ``python -m kerbheat`` and ``spark-submit``."""

from kerbheat.cli import main

if __name__ == "__main__":
    main()
