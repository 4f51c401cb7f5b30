"""Entry point for spark-submit; accepts the same arguments as `python -m hoistway`."""

import sys

from hoistway.cli import main

if __name__ == "__main__":
    sys.exit(main())
