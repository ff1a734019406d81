"""CLI entry point for ``python -m rinkcast`` and ``spark-submit rinkcast/__main__.py``."""

import sys

from rinkcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
