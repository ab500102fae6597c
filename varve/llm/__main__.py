"""`python -m varve.llm JOB --input FOLDER` runs one corpus operator on its full input table."""

from varve.catalog import get_module_jobs
from varve.cli import main
from varve.llm import queries

if __name__ == "__main__":
    main(available=get_module_jobs(queries))
