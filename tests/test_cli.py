"""End-to-end CLI tests, from image ingestion to gold layer export."""

import json

import pytest

from tests.builders import JPEG, line, to_sorted_tuples
from tillroll.cli import main
from tillroll.sources.layers import read_monthly_silver
from tillroll.sources.plain import load
from tillroll.sources.topics import FolderTopic


def _make_fake_model():
    def connect():
        return lambda prompt, image=None: image[4:].decode() if image else "Fruta"

    return connect


connect = _make_fake_model()


@pytest.mark.parametrize("ingest", ["ingest", "watch --once"])
def test_pipeline_runs_from_images_to_exports(spark, tmp_path, ingest):
    (tmp_path / "images").mkdir()
    ticket = {"supermarket": "Sol", "date": "2025-1-2", "items": [line("Pera", 2)]}
    (tmp_path / "images" / "a.jpg").write_bytes(JPEG + json.dumps(ticket).encode())
    for command in (
        f"{ingest} @images --tables @raw --topic @topic --no-convert --connect {__name__}:connect",
        "stream --topic @topic --silver @silver --gold @gold --once",
        "dashboard @silver @dashboard --month 2025-01",
        "compact @silver @monthly --nested",
        "export gold @gold @export",
        "publish @silver --topic @second --key again",
    ):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)

    assert to_sorted_tuples(load(spark, f"{tmp_path}/dashboard/tickets_per_month")) == [
        ("2025-01", 1, 1)
    ]
    exported_df = spark.read.json(f"{tmp_path}/export")
    assert to_sorted_tuples(exported_df, "supermarket", "category", "total_spent") == [
        ("Sol", "Fruta", 2.0)
    ]
    assert to_sorted_tuples(
        FolderTopic(f"{tmp_path}/second").read(spark), "msg_key"
    ) == [("again",)]
    monthly_df = read_monthly_silver(spark, f"{tmp_path}/monthly", nested=True)
    assert to_sorted_tuples(monthly_df, "month", "items.name") == [
        ("2025-01", ["Pera"])
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/raw/images"), "filename"
    ) == [("a.jpg",)]


def test_new_image_with_reused_filename_is_archived_and_published(spark, tmp_path):
    (tmp_path / "images").mkdir()
    command = "ingest @images --tables @raw --topic @topic --no-convert"
    command += f" --connect {__name__}:connect"
    for total in (1, 2, 2):
        (tmp_path / "images" / "IMG_0001.jpg").write_bytes(
            JPEG + b'{"total": %d}' % total
        )
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
    assert spark.read.parquet(f"{tmp_path}/raw/images").count() == 2
    published = to_sorted_tuples(FolderTopic(f"{tmp_path}/topic").read(spark), "value")
    assert [json.loads(value)["total"] for (value,) in published] == ["1", "2"]


def test_ingest_fails_fast_when_codec_is_missing(spark, monkeypatch):
    monkeypatch.setattr("tillroll.cli.codec_installed", lambda: False)
    with pytest.raises(SystemExit, match="images extra"):
        main("ingest in --tables out --topic topic --connect a:b".split(), spark)


def test_plans_are_listed_and_run_by_name(spark, tmp_path, sample_dir, capsys):
    main([])
    assert "spend_by_month: Monthly tickets and spend" in capsys.readouterr().out
    main(
        ["run", "spend_by_month", sample_dir("sf0.001"), "--save", f"{tmp_path}/out"],
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
    main(
        ["run", "dashboard_refresh", sample_dir("sf0.001"), "--out-dir", str(tmp_path)],
        spark,
    )
    assert "tickets_per_month" in capsys.readouterr().out
    assert load(spark, f"{tmp_path}/months").count() > 0
