"""The command line runs the jobs end to end on a small folder of tables."""

import json
import os

from spinlog.__main__ import main


def test_init_then_refresh(spark, data_dir, tmp_path, capsys):
    tables = str(tmp_path / "tables")
    main(["init", "--tables", tables])
    landed = os.path.join(data_dir, "sf0.001")
    main(["refresh", "--tables", tables, "--landed", landed, "--exports", str(tmp_path / "exports")])
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["counts"]["new_plays"] > 0
    assert sorted(os.listdir(tmp_path / "exports")) == sorted(os.path.basename(p) for p in out["exports"].values())
    main(["ingest", "--tables", tables, "--landed", landed])
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert again["new_plays"] == 0
