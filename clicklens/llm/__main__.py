"""Run a corpus job: ``python -m clicklens.llm --help``."""

from clicklens.cli import main
from clicklens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
