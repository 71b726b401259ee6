"""``python -m barlake``: the daily jobs from the command line."""

import sys

from barlake.cli import main

sys.exit(main())
