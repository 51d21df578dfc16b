"""Entry point for ``python -m shortfall`` and for ``spark-submit``."""

import sys

from shortfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
