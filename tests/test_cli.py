"""The command-line run: writes the log, reports the gate, exits non-zero on failure."""

import os

from daymon.__main__ import main
from daymon.operators.log import read_log


def test_cli_backfill_then_rerun(spark, sf001, tmp_dir, capsys):
    log_path = os.path.join(tmp_dir, "audit_log")
    args = ["run", "--tables", sf001, "--log", log_path, "--target", "1", "--start", "2025-05-01",
            "--end", "2025-05-31", "--backfill", "--run-ts", "2025-06-01T12:00:00Z"]
    code = main(args, spark)
    out = capsys.readouterr().out
    assert code in (0, 1) and '"rows_checked"' in out
    first = sorted(map(tuple, read_log(spark, log_path).collect()), key=str)
    assert {r[0].month for r in first} == {5}
    assert main(args, spark) == code
    assert sorted(map(tuple, read_log(spark, log_path).collect()), key=str) == first


def test_cli_unknown_target(spark, sf001, tmp_dir):
    assert main(["run", "--tables", sf001, "--log", os.path.join(tmp_dir, "x"), "--target", "99"], spark) == 2
