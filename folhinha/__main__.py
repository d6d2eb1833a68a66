"""Entry point for ``python -m folhinha`` and for ``spark-submit``."""

import sys

from folhinha.cli import main

if __name__ == "__main__":
    sys.exit(main())
