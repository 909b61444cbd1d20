"""CLI entry point for the corpus jobs: ``python -m creditloom.llm <job> --input FOLDER [--output FOLDER]``."""

from creditloom.cli import get_module_jobs, main
from creditloom.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
