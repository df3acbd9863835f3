"""Run one job from the command line.

    python -m carelake JOB SOURCE_DIR [--out PATH] [--param NAME=VALUE ...]

The job's result is written as Parquet to ``--out`` (which must not exist yet) or, without it, its
row count and first rows are printed. Parameters are passed as keyword arguments.
"""

from __future__ import annotations

import argparse
import inspect

from carelake.plans import (care_jobs, claims_jobs, clinical_jobs, daily, encounter_jobs, fhir_jobs, hl7_jobs,
                            observation_jobs, patient_jobs)
from carelake.session import build_session
from carelake.streaming import jobs as stream_jobs

MODULES = (fhir_jobs, patient_jobs, claims_jobs, encounter_jobs, hl7_jobs, observation_jobs, stream_jobs,
           clinical_jobs, care_jobs, daily)


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and inspect.isfunction(fn) and fn.__module__ == mod.__name__:
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="python -m carelake")
    ap.add_argument("job")
    ap.add_argument("source_dir")
    ap.add_argument("--out")
    ap.add_argument("--master", default=None)
    ap.add_argument("--param", action="append", default=[])
    args = ap.parse_args(argv)
    fn = find_job(args.job)
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = build_session(args.master) if args.master else build_session()
    df = fn(spark, args.source_dir, **params)
    if args.out:
        df.write.parquet(args.out)
    else:
        print(df.count())
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
