"""Entry point for `python -m runledger` and spark-submit."""

import sys

from runledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
