"""Run a corpus job on a data directory, save its result and show the first rows."""

import argparse
import inspect
from collections.abc import Sequence

from sensorloom.llm import jobs
from sensorloom.session import build_session
from sensorloom.sources.tables import get_job_dataset, save

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.export_tokens,
        jobs.find_benchmark_leaks,
        jobs.group_near_duplicates,
        jobs.mix_documents,
        jobs.scan_licenses,
        jobs.score_quality,
        jobs.score_toxicity,
        jobs.search_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and save its result to a table of the same name, next to any archive it writes."""
    parser = argparse.ArgumentParser(prog="sensorloom.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--out", help="where to write (default: a new folder in the shared one)"
    )
    arguments = parser.parse_args(argv)

    spark, job = build_session(), JOBS[arguments.job]
    output_root = get_job_dataset(spark, arguments.out)
    options = (
        {"out_dir": output_root.location}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    save(job(spark, arguments.data_dir, **options), output_root / arguments.job).show()
    print(f"The tables are in {output_root.location}")


if __name__ == "__main__":
    main()
