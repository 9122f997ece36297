"""CLI entry point for `python -m panelworks` and spark-submit."""

import sys

from panelworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
