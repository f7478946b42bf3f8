"""CLI entry point for ``python -m hcplens`` and ``spark-submit``."""

from hcplens.cli import main

if __name__ == "__main__":
    main()
