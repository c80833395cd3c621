"""CLI entry point for `python -m marketlake` and `spark-submit`."""

import sys

from marketlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
