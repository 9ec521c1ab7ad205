"""Lake files are found by day and channel, without looking into other folders."""

import os

from chanlake.sources import lake_files, message_lake
from tests import golden


def _write(root, files):
    for name, content in files:
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(content if isinstance(content, bytes) else content.encode())


def test_the_whole_lake_reads_as_its_listing_with_manifests(spark, tmp_path):
    _write(tmp_path, golden.MESSAGE_FILES)
    got = {row.path: row.content for row in lake_files.read_documents(spark, str(tmp_path)).collect()}
    assert got == {path: content for path, content in golden.MESSAGE_FILES if path.count("/") == 2 and path.endswith(".json")}
    assert any("/_" in path for path in got)
    plain = {row.path: row.modified for row in message_lake.read_listing(spark, str(tmp_path)).collect()}
    listed = {row.path: row.modified for row in lake_files.find_files(spark, str(tmp_path)).collect()}
    assert plain and all(abs((listed[path] - when).total_seconds()) < 1 for path, when in plain.items())


def test_folders_that_a_filter_excludes_are_not_listed(spark, tmp_path):
    days = [f"2024-01-0{day}/{channel}/{number}.json" for day in (1, 2, 3) for channel in ("a", "b") for number in (1, 2)]
    _write(tmp_path, [(name, "{}") for name in days])
    reader = lake_files.LakeReader(str(tmp_path))
    other = lake_files.GreaterThan(("bytes",), 0)
    assert list(reader.pushFilters([lake_files.EqualTo(("lake_date",), "2024-01-02"), other,
                                    lake_files.In(("channel_username",), ("b", "c"))])) == [other]
    assert [part.names for part in reader.partitions()] == [[("2024-01-02", "b")]]

    got = lake_files.read_documents(spark, str(tmp_path), "2024-01-02", "2024-01-02")
    assert sorted(row.path for row in got.collect()) == [name for name in days if name.startswith("2024-01-02")]
    found = lake_files.find_files(spark, str(tmp_path)).where("lake_date > '2024-01-01' and channel_username = 'a' and bytes > 1")
    assert sorted(row.path for row in found.collect()) == [name for name in days if "/a/" in name and "01-01" not in name]


def test_missing_lakes_and_deleted_files_give_no_rows(spark, tmp_path):
    assert lake_files.find_files(spark, f"{tmp_path}/none").count() == 0
    _write(tmp_path, [("2024-01-01/a/1.json", "{}")])
    listed = spark.createDataFrame([("2024-01-01/a/1.json", None), ("2024-01-01/a/gone.json", None)], "path string, modified timestamp")
    assert [bytes(row.content) for row in lake_files.read_files(listed, str(tmp_path)).collect()] == [b"{}"]
