"""CLI entry point for ``python -m clicklens`` and spark-submit."""

from clicklens.cli import main

if __name__ == "__main__":
    main()
