"""Run one of the corpus jobs and write its result as Parquet."""

import argparse
from collections.abc import Sequence
from inspect import getmembers, isfunction, signature

from strongroom.llm import jobs
from strongroom.session import build_session

JOBS = {
    name: job
    for name, job in getmembers(jobs, isfunction)
    if [*signature(job).parameters] == ["spark", "corpus_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m strongroom.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    arguments = parser.parse_args(argv)
    JOBS[arguments.job](build_session(), arguments.corpus).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
