"""Run one of the corpus jobs and write its result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from chartlake.llm.queries import JOBS
from chartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m chartlake.llm", description=__doc__
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
