"""``python -m tasksmith JOB ROOT OUT``: see :mod:`tasksmith.cli`."""

import sys

from tasksmith.cli import main

sys.exit(main())
