"""Run one job by name over a folder of tables and store its result.

    python -m tripgraph <job> <data_dir> <out_path> [--format parquet|csv|json] [--param key=value ...]

``<job>`` is any function of ``tripgraph.plans.jobs`` or ``tripgraph.streaming.jobs`` that
takes ``(spark, data_dir)``. Parameters are passed as keyword arguments (numbers parsed).
"""

from __future__ import annotations

import argparse
import inspect

from tripgraph.plans import jobs
from tripgraph.session import build_session, scratch
from tripgraph.streaming import jobs as stream_jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


# Functions with the (spark, data_dir) shape that are building blocks rather than queries.
_HELPERS = {"load_timetable", "batch_equivalent"}


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns_rows = not name.startswith(("_", "write_", "run_")) and name not in _HELPERS
            if fn.__module__ == module.__name__ and returns_rows and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripgraph", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available()))
    parser.add_argument("data_dir")
    parser.add_argument("out_path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"tripgraph-{args.job}")
    with scratch():
        df = available()[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out_path)


if __name__ == "__main__":
    main()
