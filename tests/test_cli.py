"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from tidewater.__main__ import main
from tidewater.session import run_dir


def test_cli_writes_result(spark, small_dir):
    out = f"{run_dir(spark, 'test_cli')}/out"
    main(["tidewater.plans.topics:topic_value_read", small_dir, out])
    written = spark.read.parquet(out)
    assert written.columns == ["kafka_partition", "msg_offset", "msg_ts", "value"]
    assert written.count() == spark.read.parquet(f"{small_dir}/counter_msgs.parquet").distinct().count()
