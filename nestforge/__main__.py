"""Command line: ``python -m nestforge <job> <source folder> [target]``.

Runs one job from :mod:`nestforge.plans.jobs` on the tables in the source
folder and prints its result (at most ``--show`` rows).  ``migrate`` with a
target replaces the collections there, e.g.::

    python -m nestforge migrate /data/export /data/collections
"""

from __future__ import annotations

import argparse
import inspect

from nestforge.plans import jobs

JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nestforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source")
    parser.add_argument("target", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"nestforge-{args.job}").getOrCreate()
    fn = JOBS[args.job]
    kwargs = {"target": args.target} if args.target and "target" in inspect.signature(fn).parameters else {}
    fn(spark, args.source, **kwargs).show(args.show, truncate=80)


if __name__ == "__main__":
    main()
