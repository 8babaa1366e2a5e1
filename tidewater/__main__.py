"""Run one job and write its result as Parquet.

    python -m tidewater tidewater.plans.telemetry:vehicle_status_upsert /data /out/status
    python -m tidewater tidewater.plans.streams:record_replica_sync /data /out/replica --master local[8]

The job is named as ``module:function``; it receives the session and the
data folder and its result is written to the output folder (which must not
exist yet).  Streaming jobs keep their checkpoints below
``spark.checkpoint.dir``; pass ``--checkpoint-dir`` where the session has
none.
"""

from __future__ import annotations

import argparse
import importlib

from tidewater.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tidewater", description=__doc__.split("\n")[0])
    p.add_argument("job", help="module:function, e.g. tidewater.plans.telemetry:latest_status_by_vin")
    p.add_argument("data_dir", help="folder holding the input tables as NAME.parquet")
    p.add_argument("out_dir", help="output folder for the result (Parquet)")
    p.add_argument("--master", default=None)
    p.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints, if not configured")
    args = p.parse_args(argv)
    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"tidewater {name}", args.master, **conf)
    job(spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
