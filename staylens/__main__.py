"""Entry point for ``python -m staylens`` and for ``spark-submit``."""

import sys

from staylens.cli import main

sys.exit(main())
