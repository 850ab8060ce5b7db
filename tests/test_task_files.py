"""Tests that tasks write files atomically."""

import pytest

from zonekit.task_files import create_file


def test_concurrent_writes_are_atomic_and_last_writer_wins(tmp_path):
    path = tmp_path / "a b%20c"
    with create_file(f"file:{path}") as slow_writer:
        slow_writer.write(b"sl")
        with create_file(f"file:{path}") as fast_writer:
            fast_writer.write(b"quick")
            assert not path.exists()
        assert path.read_bytes() == b"quick"
        slow_writer.write(b"ow")
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == {path: b"slow"}


def test_failed_write_leaves_no_partial_output_and_preserves_existing_file(tmp_path):
    path = tmp_path / "file"
    path.write_bytes(b"earlier")
    with pytest.raises(InterruptedError), create_file(f"file:{path}") as file:
        file.write(b"half")
        raise InterruptedError
    assert {file: file.read_bytes() for file in tmp_path.iterdir()} == {
        path: b"earlier"
    }
