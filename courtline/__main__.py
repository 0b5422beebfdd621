"""Run one job from the shell and write its result as Parquet.

    python -m courtline JOB DATA_FOLDER OUTPUT_FOLDER [--master URL]
"""

from __future__ import annotations

import argparse
import inspect

from courtline import jobs
from courtline.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtline", description=__doc__)
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    # The output folder must not exist yet; nothing already there is replaced.
    getattr(jobs, args.job)(spark, args.data_folder).write.mode("errorifexists") \
        .parquet(args.output_folder)
    spark.stop()


if __name__ == "__main__":
    main()
