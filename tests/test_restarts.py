"""A served stream goes on after its driver was replaced by another process."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

# Lands one file of students, runs the stream to its end and prints what is served.
RUN = """
import datetime as dt, sys
from stratum.session import build_session
from stratum.streaming import flows
folder, day = sys.argv[1], int(sys.argv[2])
spark = build_session("local[2]", conf={"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2",
    "spark.sql.warehouse.dir": folder + "/warehouse", "spark.checkpoint.dir": folder + "/shared"})
at = dt.datetime(2026, 3, day, 12, 0)
rows = [("f%d" % day, i, at, g, 60 + i) for i, g in enumerate(["Male", "Female", "Male"])]
df = spark.createDataFrame(rows, "file_path string, line_no long, landed_at timestamp, Gender string, Exam_Score int")
df.coalesce(1).write.mode("append").parquet(folder + "/landing")
stream = spark.readStream.schema(df.schema).parquet(folder + "/landing")
flows.run_to_end(flows.start_upsert(flows.windowed_gender_means(stream), "served.windows", folder + "/progress"))
served = flows.latest_rows(spark, "served.windows", ("window_start", "Gender"))
print("SERVED", served.select("window_start").distinct().count(), served.selectExpr("sum(n)").first()[0])
"""


def test_served_windows_survive_a_new_driver(tmp_path):
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    said = []
    for day in (2, 3):
        done = subprocess.run(
            [sys.executable, "-c", RUN, str(tmp_path), str(day)], env=env, capture_output=True, text=True, timeout=300
        )
        said += [line for line in done.stdout.splitlines() if line.startswith("SERVED")] or [done.stderr[-2000:]]
    assert said == ["SERVED 4 12", "SERVED 8 24"]
