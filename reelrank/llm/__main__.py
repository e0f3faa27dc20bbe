"""``python -m reelrank.llm JOB`` runs one of the corpus jobs."""

from reelrank import cli
from reelrank.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
