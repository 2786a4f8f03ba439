"""CLI entry point for `python -m panelcast` and spark-submit."""

import sys

from panelcast.cli import main

sys.exit(main())
