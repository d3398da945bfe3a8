"""CLI entry point for ``python -m keyfold`` and ``spark-submit``."""

import sys

from keyfold.cli import main

sys.exit(main())
