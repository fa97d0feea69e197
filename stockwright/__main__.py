"""Entry point for ``python -m stockwright`` and ``spark-submit``."""

import sys

from stockwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
