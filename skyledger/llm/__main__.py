"""CLI entry point for the corpus jobs: `python -m skyledger.llm JOB TABLES`."""

from skyledger import cli
from skyledger.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
