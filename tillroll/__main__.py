"""``python -m tillroll ...`` runs the command line."""

import sys

from tillroll.cli import main

sys.exit(main())
