"""Run one corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from wardlens.llm import jobs
from wardlens.runtime.session import get_or_create_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.url_verdicts,
        jobs.document_languages,
        jobs.quality_verdicts,
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.benchmark_overlap,
        jobs.token_counts,
        jobs.byte_pair_round_trip,
        jobs.stored_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="python -m wardlens.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "folder", help="where documents.parquet and the other tables lie"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    parser.add_argument("--out-dir", help="where stored_tokens leaves its files")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    result = job(
        get_or_create_session(),
        args.folder,
        **({"out_dir": args.out_dir} if job is jobs.stored_tokens else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
