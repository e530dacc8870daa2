"""The command-line runner."""

import os

from pluvio.cli import jobs, main


def test_main_writes_result(spark, data_root, out_dir):
    target = os.path.join(out_dir, "result")
    main(["series_baseline", os.path.join(data_root, "sf0.001"), "--out", target])
    assert spark.read.parquet(target).columns == ["gauge_id", "n", "mean", "std", "threshold"]
