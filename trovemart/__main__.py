"""Run a job with ``python -m trovemart``, or pass this file to ``spark-submit``."""

from trovemart.cli import main

if __name__ == "__main__":
    main()
