"""Command-line entry point: ``python -m lendlake.llm JOB DATA_DIR [options]``."""

from lendlake.cli import main
from lendlake.llm import jobs
from lendlake.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
