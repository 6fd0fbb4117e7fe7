"""Run the CLI as ``python -m hitwatch``."""

import sys

from hitwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
