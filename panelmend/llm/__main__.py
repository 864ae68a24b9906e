"""Run one corpus job: ``python -m panelmend.llm JOB DATA_DIR OUTPUT_DIR [NAME=VALUE ...]``."""

from panelmend.cli import discover_jobs, main
from panelmend.llm import jobs

if __name__ == "__main__":
    main(
        jobs=discover_jobs(jobs),
        description="Prepare a text corpus for training language models.",
    )
