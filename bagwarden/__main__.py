"""Entry point for ``python -m bagwarden`` and spark-submit."""

import sys

from bagwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
