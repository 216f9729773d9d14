"""Command-line entry point for corpus jobs: ``python -m moodmill.llm --help``."""

from moodmill import cli
from moodmill.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
