"""Run a corpus job: ``python -m shelfweek.llm JOB --data-dir ...``."""

from shelfweek.cli import jobs_of, main
from shelfweek.llm import jobs

if __name__ == "__main__":
    main(jobs=jobs_of(jobs))
