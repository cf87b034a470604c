"""CLI entry point for corpus jobs: ``python -m bounceback.llm JOB DATA_DIR``."""

from bounceback.cli import main
from bounceback.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
