"""Entry point for ``python -m shopquay`` and for ``spark-submit``."""

import sys

from shopquay.cli import main

if __name__ == "__main__":
    sys.exit(main())
