"""Entry point for ``python -m portal_lake`` and for ``spark-submit``."""

import sys

from portal_lake.cli import main

if __name__ == "__main__":
    sys.exit(main())
