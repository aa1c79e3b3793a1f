"""CLI entry point for ``python -m pulseloom`` and ``spark-submit``."""

import sys

from pulseloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
