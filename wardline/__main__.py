"""Run one job and write its result as Parquet.

    python -m wardline <job> <data_dir> <output_dir>
    python -m wardline --list

The output folder must not exist yet; the session's settings (master,
``spark.checkpoint.dir``) come from spark-submit or the environment.
"""

from __future__ import annotations

import inspect
import sys

from wardline import jobs
from wardline.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    if len(argv) != 3 or argv[0] not in job_names():
        print(__doc__, file=sys.stderr)
        return 2
    name, data_dir, out = argv
    spark = build_session(f"wardline-{name}")
    getattr(jobs, name)(spark, data_dir).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
