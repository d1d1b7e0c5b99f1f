"""Tests for recursive file listing in Spark tasks."""

from quaylog.sources.listing import FileSet, list_tree


def test_list_tree_does_not_rescan_through_a_file_source(spark, tmp_path, monkeypatch):
    sizes = {"a": 3, "empty": 0, "in/_hidden": 2, "in/b": 1}
    (tmp_path / "in").mkdir()
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    monkeypatch.delattr(FileSet, "read")
    assert sorted(list_tree(spark, str(tmp_path)).collect()) == sorted(sizes.items())
