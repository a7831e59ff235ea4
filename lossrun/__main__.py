"""Entry point for ``python -m lossrun``."""

import sys

from lossrun.cli import main

sys.exit(main())
