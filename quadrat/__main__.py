"""Entry point for ``python -m quadrat`` and for ``spark-submit``."""

import sys

from quadrat.cli import main

if __name__ == "__main__":
    sys.exit(main())
