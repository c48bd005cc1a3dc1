"""A load that stops while day folders are replaced is finished by the next one."""

import shutil
from pathlib import Path

import pytest
from marketflow.plans import load_jobs
from marketflow.sources import tables
from tests.oracle import normalized


def test_next_load_finishes_the_overwrite(spark, small_dir, tmp_path, monkeypatch):
    history, stage = (tables.read_table(spark, small_dir, name) for name in ("market_history", "market_stage"))
    whole, broken = str(tmp_path / "whole"), str(tmp_path / "broken")
    for path in (whole, broken):
        tables.write_history(history, path)
    load_jobs.load_into_history(spark, whole, stage, str(tmp_path / "q1"))

    def stop(spark, copy, path):
        shutil.rmtree(f"{path}/ingestion_date=2024-03-24")  # the old day is gone, the new one never came
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_replace_days", stop)
        with pytest.raises(KeyboardInterrupt):
            load_jobs.load_into_history(spark, broken, stage, str(tmp_path / "q2"))
    for _ in range(2):
        load_jobs.load_into_history(spark, broken, stage, str(tmp_path / "q2"))
        assert normalized(tables.read_history(spark, broken).collect()) == normalized(tables.read_history(spark, whole).collect())


def test_stopped_removal_of_an_applied_copy_loses_nothing(spark, small_dir, tmp_path, monkeypatch):
    history, stage = (tables.read_table(spark, small_dir, name) for name in ("market_history", "market_stage"))
    path = str(tmp_path / "history")
    tables.write_history(history, path)

    def stop(spark, copy):
        # Some of the copy's files are gone, its _SUCCESS is still there.
        parts = sorted(Path(copy).glob("part-*"))
        assert len(parts) > 1
        for part in parts[::2]:
            part.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(tables, "remove_own_dir", stop)
        with pytest.raises(KeyboardInterrupt):
            load_jobs.load_into_history(spark, path, stage.repartition(4), str(tmp_path / "q"))
    loaded = normalized(tables.read_history(spark, path).collect())
    load_jobs.load_into_history(spark, path, stage.limit(0), str(tmp_path / "q"))
    assert normalized(tables.read_history(spark, path).collect()) == loaded
    assert len(loaded) == load_jobs.load_stage_into_history(spark, small_dir).count()
