"""Run one corpus query from the command line, or list the available queries if no name is given."""

from skyquilt.__main__ import main
from skyquilt.jobs import discover_jobs
from skyquilt.llm import queries
from skyquilt.llm.corpus import TABLES

if __name__ == "__main__":
    main(jobs=discover_jobs(queries), tables=TABLES)
