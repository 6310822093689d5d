"""CLI entry point for `python -m quotemart` and `spark-submit`."""

import sys

from quotemart.cli import main

sys.exit(main())
