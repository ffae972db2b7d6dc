"""Run one job from the command line and store its result as Parquet.

    python -m ratingscope <module>.<job> <data_dir> <output_dir>

``<module>.<job>`` names a ``run_*`` function of :mod:`ratingscope.plans` or
:mod:`ratingscope.streaming`, e.g. ``reviews.run_reviewer_rollup`` or
``jobs.run_reviewer_rollup_incremental``; ``python -m ratingscope list`` prints them.
"""

from __future__ import annotations

import importlib
import pkgutil
import sys

from pyspark.sql import SparkSession

import ratingscope.plans
import ratingscope.streaming

PACKAGES = (ratingscope.plans, ratingscope.streaming)


def available_jobs() -> dict[str, object]:
    jobs = {}
    for package in PACKAGES:
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name in dir(module):
                if name.startswith("run_") and callable(getattr(module, name)):
                    jobs[f"{info.name}.{name}"] = getattr(module, name)
    return jobs


def main(argv: list[str]) -> int:
    jobs = available_jobs()
    if argv[:1] == ["list"]:
        print("\n".join(sorted(jobs)))
        return 0
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__, file=sys.stderr)
        return 2
    name, data_dir, output_dir = argv
    spark = SparkSession.builder.appName(f"ratingscope {name}").getOrCreate()
    jobs[name](spark, data_dir).write.mode("errorifexists").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
