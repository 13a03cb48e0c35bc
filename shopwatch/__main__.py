"""Entry point for ``python -m shopwatch`` and ``spark-submit``."""

import sys

from shopwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
