"""CLI entry point for ``python -m landledger`` and ``spark-submit``."""

import sys

from landledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
