"""Entry point for ``python -m demandcast`` and for ``spark-submit``."""

import sys

from demandcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
