"""CLI entry point for `python -m tablewash` and spark-submit."""

import sys

from tablewash.cli import main

if __name__ == "__main__":
    sys.exit(main())
