"""Entry point for `python -m hoistway`."""

import sys

from hoistway.cli import main

if __name__ == "__main__":
    sys.exit(main())
