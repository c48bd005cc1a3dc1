"""Bronze batches land whole or not at all, and manifests prove their content."""

import json

import pytest
from pyspark.sql import functions as F
from marketflow.sources.whole_batches import altered_batches, land_batches, read_landed, read_manifests


@pytest.fixture
def pages(spark):
    # Made-up pages of two runs.
    rows = [(run, page, "2024-03-10T02:30:00", "markets_api", json.dumps([{"id": f"é{page}"}] * page)) for run in ("a:1+0", "b") for page in (3, 1, 2)]
    return spark.createDataFrame(rows, "run_id string, page_number int, ingestion_ts string, source string, data string").repartition(4)


def test_failed_task_leaves_no_batch(spark, pages, tmp_path):
    root = str(tmp_path / "bronze")
    # A page without text fails the task that writes it; other tasks write theirs.
    broken = pages.withColumn("data", F.when((F.col("run_id") != "b") | (F.col("page_number") != 2), F.col("data")))
    with pytest.raises(Exception, match="encode"):
        land_batches(broken, root)
    assert read_manifests(spark, root).count() == 0 and read_landed(spark, root).count() == 0
    assert list((tmp_path / "bronze" / "pages").glob("*")) == []


def test_landing_twice_leaves_one_batch(spark, pages, tmp_path):
    root = str(tmp_path / "bronze")
    for _ in range(2):
        land_batches(pages, root)
    assert sorted(read_landed(spark, root).select(*pages.columns).collect()) == sorted(pages.collect())
    manifest = {r.run_id: r for r in read_manifests(spark, root).collect()}
    assert manifest.keys() == {"a:1+0", "b"} and manifest["b"].pages == [1, 2, 3] and manifest["b"].assets == 6
    # Files without a manifest are not read.
    (tmp_path / "bronze" / "pages" / "stray.json").write_text('{"run_id":"c","page_number":1}\n')
    assert read_landed(spark, root).count() == 6 and altered_batches(spark, root).count() == 0


@pytest.mark.parametrize("damage", ["altered", "lost"])
def test_damage_is_found(spark, pages, tmp_path, damage):
    root = str(tmp_path / "bronze")
    land_batches(pages, root)
    name = next(r.files[0] for r in read_manifests(spark, root).collect() if r.run_id == "b")
    file = tmp_path / "bronze" / name
    file.write_text(file.read_text().replace("u00e9", "u00e8") if damage == "altered" else "")
    assert [r.run_id for r in altered_batches(spark, root).collect()] == ["b"]
