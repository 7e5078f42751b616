import os

from fleetgauge.__main__ import jobs, main


def test_cli_lists_and_runs_a_job(spark, small_dir, tmp_folder, capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) and any(l.startswith("top_extended_vehicles:") for l in listed)
    out = os.path.join(tmp_folder, "top")
    assert main(["run", "top_extended_vehicles", small_dir, out]) == 0
    assert spark.read.parquet(out).columns[:2] == ["rank", "taxi_id"]
