"""`python -m hoistway.llm` runs the corpus jobs and reports."""

import sys

from hoistway.cli import main
from hoistway.llm.jobs import JOBS, REPORTS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS, reports=REPORTS))
