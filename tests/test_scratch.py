from concurrent.futures import ThreadPoolExecutor

import pytest

from tickframe.sources.folders import (
    exists,
    scratch_folder,
    scratch_scope,
    get_shared_folder,
)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    preexisting_dir = scratch_folder(spark, "earlier")
    with scratch_scope(spark, "outer"), ThreadPoolExecutor() as pool:
        other_thread_dir = pool.submit(scratch_folder, spark, "other").result()
        with scratch_scope(spark, "inner"):
            inner_dir = scratch_folder(spark, "table")
        outer_dir = scratch_folder(spark, "table")
        assert outer_dir.startswith(get_shared_folder(spark))
        assert exists(spark, outer_dir) and not exists(spark, inner_dir)
    assert (
        exists(spark, preexisting_dir)
        and exists(spark, other_thread_dir)
        and not exists(spark, outer_dir)
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(OSError, match="stopped"), scratch_scope(spark, "failing"):
        folder = scratch_folder(spark, "table")
        raise OSError("stopped")
    assert not exists(spark, folder) and "failing" not in scratch_folder(spark, "later")
