"""Entry point for `python -m casewatch` and `spark-submit`."""

import sys

from casewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
