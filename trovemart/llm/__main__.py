"""Run a corpus job with ``python -m trovemart.llm``, or pass this file to ``spark-submit``."""

from trovemart.cli import discover_jobs, main
from trovemart.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
