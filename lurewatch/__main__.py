"""CLI entry point. Run `python -m lurewatch`, or pass this file to `spark-submit`."""

import sys

from lurewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
