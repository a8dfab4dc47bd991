"""CLI entry point for ``python -m comove`` and ``spark-submit``."""

import sys

from comove.cli import main

if __name__ == "__main__":
    sys.exit(main())
