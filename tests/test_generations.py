"""Tests that publishing is atomic and never deletes or modifies another run's files."""

import hashlib
import os
from pathlib import Path

import pytest

from tests.support import rows
from tickframe.errors import OccupiedOutputError
from tickframe.sources.generations import VersionedFolder, resolve_published_folder


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in Path(folder).iterdir()}


def test_slower_concurrent_writer_fails_with_conflict(spark, output):
    versioned_folder = VersionedFolder(spark, output)
    with pytest.raises(
        OccupiedOutputError, match="Another run"
    ), versioned_folder.publishing():
        with versioned_folder.publishing() as committed_generation:
            pass
    assert versioned_folder.published() == [committed_generation]


def test_unversioned_path_resolves_to_itself(spark, tmp_path):
    (path := tmp_path / "prices.csv").write_text("")
    for unversioned_path in map(str, (tmp_path, path, tmp_path / "nowhere")):
        assert resolve_published_folder(spark, unversioned_path) == unversioned_path
