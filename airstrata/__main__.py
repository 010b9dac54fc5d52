"""Entry point for ``python -m airstrata`` and for ``spark-submit``."""

from airstrata.cli import main

if __name__ == "__main__":
    main()
