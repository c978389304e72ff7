"""Tests for atomic file writes from Spark tasks."""

import pytest

from signalyard.storage import Folder


@pytest.fixture
def root(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "Prüfung #2 50%"))


def test_failed_write_preserves_existing_file_and_removes_temp_file(root, tmp_path):
    with root.create("a/file") as stream:
        stream.write(b"old")
    with pytest.raises(RuntimeError), root.create("a/file") as stream:
        stream.write(b"new")
        raise RuntimeError("made-up failure")
    assert {
        path.name: path.read_bytes() for path in tmp_path.glob("Prüfung #2 50%/a/*")
    } == {"file": b"old"}


def test_concurrent_writes_to_same_file_are_isolated(root):
    with root.create("file") as first, root.create("file") as second:
        first.write(b"first")
        second.write(b"second")
        assert root.files("") == []
    with root.open("file") as stream:
        assert stream.read() == b"first"
