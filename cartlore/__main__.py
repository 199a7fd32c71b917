"""Entry point for ``python -m cartlore`` and spark-submit."""

import sys

from cartlore.cli import main

if __name__ == "__main__":
    sys.exit(main())
