"""Entry point for ``python -m reelgrove`` and ``spark-submit``."""

import sys

from reelgrove.cli import main

if __name__ == "__main__":
    sys.exit(main())
