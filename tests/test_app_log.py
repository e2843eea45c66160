import json

from linkledger.sources import app_log


def test_lines_are_typed_masked_and_errors_kept_apart(spark, tmp_path):
    # log lines invented for this test; the token is not a real credential
    lines = [
        (1, json.dumps({"level": "info", "message": "kettle boiled", "timestamp": "2031-04-05T06:07:08.090Z"})),
        (2, json.dumps({"level": "info", "message": "Password reset token for x@y.example: abcdef12",
                        "timestamp": "2031-04-05T06:07:09Z"})),
        (3, " " + json.dumps({"level": "ERROR", "message": "tea too hot", "errno": -7, "syscall": "sip",
                              "timestamp": "2031-04-05T07:00:00+01:00"}) + " "),
        (4, '{"level":"info","message":"Password reset token for x@y.example: abc'),
        (5, "   at stir (cup.js:1:2)"), (6, ""), (7, None), (8, "[1, 2]")]
    spark.createDataFrame(lines, "line_id long, line string").write.parquet(str(tmp_path / "in" / "app_log.parquet"))
    rows = {r.line_id: r for r in app_log.read_app_log_job(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert len(rows) == 8
    assert str(rows[1].ts) == "2031-04-05 06:07:08.090000" and str(rows[3].ts) == "2031-04-05 06:00:00"
    assert rows[2].message == "Password reset token for x@y.example: ***"
    assert rows[4].message.endswith(": ***") and rows[4].level is None
    assert rows[5].message.strip().startswith("at stir") and rows[8].message == "[1, 2]"
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).collect()
    assert [(r.line_id, r.errno, r.syscall) for r in errors] == [(3, -7, "sip")]
