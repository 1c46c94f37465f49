"""CLI entry point for ``python -m rentledger`` and ``spark-submit``."""

import sys

from rentledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
