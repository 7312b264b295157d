"""Tests that a scratch scope cleans up only the intermediate tables created within it."""

import pytest

from newsledger.sources.files import (
    Folder,
    new_scratch_path,
    new_shared_path,
    scratch_scope,
)


def test_scratch_scope_removes_only_its_own_files_on_failure(spark):
    def create_folder_with_file(path_factory):
        folder = Folder(spark, path_factory(spark, "notes"))
        folder.write_text("note", "text")
        return folder

    before_scope = create_folder_with_file(new_scratch_path)
    with pytest.raises(InterruptedError), scratch_scope(spark, "job"):
        in_scope = create_folder_with_file(new_scratch_path)
        shared = create_folder_with_file(new_shared_path)
        raise InterruptedError
    after_scope = create_folder_with_file(new_scratch_path)
    assert [
        folder.exists("note")
        for folder in (before_scope, in_scope, shared, after_scope)
    ] == [True, False, True, True]
    assert after_scope.path.rpartition("/")[0] == before_scope.path.rpartition("/")[0]
