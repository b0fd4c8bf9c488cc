"""Run one job from the command line and write its result as Parquet.

    python -m vidsnap <job> <data_dir> <output_path> [name=value ...]

``job`` is a function of ``vidsnap.plans.jobs``, ``vidsnap.plans.daily``,
``vidsnap.plans.tables`` or ``vidsnap.streaming.jobs``; extra ``name=value``
pairs are passed as keyword parameters, numbers where the job takes numbers.
The exit code is 1 when a run reports a failed stage or a row with ``run_ok`` false.  Jobs that change a table
take its path as a parameter, e.g. ``table_path=...``.
"""

from __future__ import annotations

import inspect
import sys

from vidsnap.plans import daily, jobs, tables
from vidsnap.session import build_session
from vidsnap.streaming import jobs as streaming


def find_job(name: str):
    for module in (jobs, daily, tables, streaming):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def typed(fn, params: dict[str, str]) -> dict[str, object]:
    """Parameter texts converted to the types of the job's defaults."""
    kinds = {"int": int, "float": float, "bool": lambda text: text.lower() in ("1", "true", "yes")}
    known = inspect.signature(fn).parameters
    return {name: kinds.get(str(known[name].annotation).split(" ")[0], str)(text) if name in known else text
            for name, text in params.items()}


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    name, data_dir, output = argv[:3]
    params = dict(arg.split("=", 1) for arg in argv[3:])
    spark = build_session(f"vidsnap-{name}")
    job = find_job(name)
    result = job(spark, data_dir, **typed(job, params))
    failed = getattr(result, "failed_stage", None)
    if failed:
        print(f"{name} failed at {failed}: {result.error}", file=sys.stderr)
    if hasattr(result, "table"):
        result = result.table
    if result is not None:
        result.write.mode("overwrite").parquet(output)
        if "run_ok" in result.columns and not spark.read.parquet(output).where("NOT run_ok").isEmpty():
            print(f"{name}: the run is not complete", file=sys.stderr)
            failed = name
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
