import os

from fieldhouse.__main__ import job_names, main, parse_params


def test_parse_params_types():
    assert parse_params(["season=2025", "position=WR", "week=-1", "label=A (QB - X)"]) == \
        {"season": 2025, "position": "WR", "week": -1, "label": "A (QB - X)"}


def test_every_job_is_a_command():
    names = job_names()
    assert "top_performers" in names and "daily_warehouse_load" in names and "stream_injury_upsert" in names
    assert not [n for n in names if n.startswith("_")] and "Tables" not in names


def test_command_writes_result(spark, sf001, tmp_path):
    out = str(tmp_path / "result")
    main(["injuries_by_status", sf001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert [r.game_status for r in sorted(rows, key=lambda r: ["Out", "Doubtful", "Questionable",
                                                                "Probable"].index(r.game_status))] == \
        ["Out", "Doubtful", "Questionable", "Probable"]
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
