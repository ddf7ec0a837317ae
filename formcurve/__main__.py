"""Entry point for ``python -m formcurve`` and ``spark-submit``."""

import sys

from formcurve.cli import main

if __name__ == "__main__":
    sys.exit(main())
