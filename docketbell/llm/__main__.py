"""The corpus jobs on the command line: `python -m docketbell.llm <job> <folder> [options]`."""

from docketbell.cli import main
from docketbell.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
