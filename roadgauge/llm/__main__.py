"""Run one corpus job on a folder of Parquet tables and save its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from roadgauge.llm import jobs
from roadgauge.session import build_session

JOBS = (
    jobs.near_duplicate_groups,
    jobs.lattice_scores,
    jobs.boilerplate_removal,
    jobs.benchmark_overlap,
    jobs.url_verdicts,
    jobs.pseudonymised_documents,
    jobs.archived_pages,
    jobs.packed_sequences,
    jobs.document_languages,
    jobs.host_quality_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="roadgauge.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("result_dir", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"roadgauge {args.job}")
    jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
