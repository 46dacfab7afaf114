"""CLI entry point for `python -m kerbsight` and `spark-submit`."""

import sys

from kerbsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
