"""Entry point for `python -m flightlens` and for `spark-submit flightlens/__main__.py`."""

import sys

from flightlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
