"""Entry point for `python -m strongroom` and spark-submit."""

import sys

from strongroom.cli import main

sys.exit(main())
