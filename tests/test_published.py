"""Published tables: readers find the current version, and only one of two writers wins."""

from __future__ import annotations

import os
import tempfile

import pytest

from welltide.sources import published as P


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def test_the_folder_alone_leads_to_the_current_version(spark, folder):
    with pytest.raises(FileNotFoundError):
        P.read_published(spark, folder)
    first = P.publish(spark.range(3), folder)
    P.publish(spark.range(5), folder)
    assert P.read_published(spark, folder).count() == 5 and first.count() == 3 and P.current_number(spark, folder) == 2


def test_of_two_writers_one_wins_and_readers_keep_its_rows(spark, folder):
    P.publish(spark.range(1), folder)
    after = P.current_number(spark, folder)
    versions = [P.new_version(folder) for _ in range(2)]
    for n, v in enumerate(versions):
        spark.range(10 + n).write.parquet(v)
    P.publish_version(spark, folder, versions[0], after)
    with pytest.raises(P.PublishedMeanwhile):
        P.publish_version(spark, folder, versions[1], after)
    assert P.read_published(spark, folder).count() == 10


def test_an_unfinished_write_changes_nothing_for_readers(spark, folder):
    P.publish(spark.range(4), folder)
    spark.range(9).write.parquet(P.new_version(folder))
    assert P.read_published(spark, folder).count() == 4


def test_the_pointer_cannot_be_renamed_over_another_one(spark, folder, monkeypatch):
    P.publish(spark.range(1), folder)
    late = P.new_version(folder)
    spark.range(2).write.parquet(late)
    # As if the other writer had published right after this one looked.
    monkeypatch.setattr(P, "current_number", lambda *_: 0)
    with pytest.raises(P.PublishedMeanwhile):
        P.publish_version(spark, folder, late, 0)
    monkeypatch.undo()
    assert P.read_published(spark, folder).count() == 1
