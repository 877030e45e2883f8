"""Entry point for ``python -m ledgerwash`` and for ``spark-submit``."""

import sys

from ledgerwash.cli import main

if __name__ == "__main__":
    sys.exit(main())
