"""Tests for listing files in a locally mounted landing directory."""

from unittest.mock import patch

from chartlake.sources.files import Location
from chartlake.sources.landing import read_new_files
from tests.support import cda
from tests.support.cda import at


def test_mounted_directory_listing_matches_hadoop_listing(spark, tmp_path):
    names = [
        "a.xml",
        "s/t/_b.xml",
        ".c",
        ".a.xml.crc",
        "d.crc",
        "e[1]*%20#?.xml",
        "f 12:30.xml",
    ]
    for i, name in enumerate(names):
        cda.write_landing_file(str(tmp_path), name, name, at(milliseconds=1250 * i))
    (tmp_path / "empty.xml").touch()
    for name, target in {
        "link": "s",
        "linked.xml": "a.xml",
        "lost": "x",
        "loop": "loop",
    }.items():
        (tmp_path / name).symlink_to(target)
    location = Location(spark, str(tmp_path))
    listing = sorted(location.filled_files())
    assert listing == sorted(location._hadoop_files())
    assert len(listing) == 8


def test_listing_mounted_directory_avoids_per_file_jvm_calls(spark, tmp_path):
    for i in range(500):
        (tmp_path / f"{i}.xml").write_text("<r/>")
    location = Location(spark, str(tmp_path))
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as send_spy:
        assert len(list(location.filled_files())) == 500
    assert sum(call.args[0].startswith("c") for call in send_spy.call_args_list) < 50


def test_read_new_files_avoids_per_file_jvm_calls(spark, tmp_path):
    for i in range(500):
        (tmp_path / f"{i}.xml").write_text("<r/>")
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(client, "send_command", wraps=client.send_command) as send_spy:
        assert (
            sum(batch_df.count() for batch_df in read_new_files(spark, str(tmp_path)))
            == 500
        )
    assert sum(str(tmp_path) in call.args[0] for call in send_spy.call_args_list) < 10


def test_new_mounted_files_are_read_in_tasks_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    contents = {f"{i}.xml": str(i) * 200_000 for i in range(60)} | {"_a.xml": "a"}
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    monkeypatch.setattr("chartlake.sources.landing.FILES_PER_GROUP", 40)
    with patch.object(
        type(spark.range(0)), "toLocalIterator", side_effect=AssertionError
    ):
        batches = list(read_new_files(spark, str(tmp_path)))
    loaded = [
        tuple(row)
        for batch_df in batches
        for row in batch_df.select("rel_path", "value").collect()
    ]
    assert len(batches) == 2
    assert sorted(loaded) == sorted(contents.items())
