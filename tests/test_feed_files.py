"""Finding delivered files: one listing for plain files, and folders of parts."""

import os

import pytest

from newsgrid.sources.feeds import read_feed_files


def put(folder, *names):
    """Made-up files that hold their own path as their only line."""
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w") as out:
            out.write(f"{name}\n")


@pytest.mark.parametrize("glob,count", [("*", 60), ("201801*.gkg.csv", 30)])
def test_plain_files_are_found_by_listing_their_folder_once(spark, scratch, capsys, glob, count):
    put(scratch, *(f"201801{day:02}.{feed}.csv" for day in range(1, 31) for feed in ("gkg", "export")))
    found = read_feed_files(spark, scratch, glob)
    assert len(found.inputFiles()) == found.count() == count
    found.explain()
    assert "InMemoryFileIndex(1 paths)" in capsys.readouterr().out


@pytest.mark.parametrize("others", [[], ["old/20180103.gkg.csv"], ["old/day=3/20180103.gkg.csv"], ["source_file=20180103.export.csv/part-0"]])
@pytest.mark.parametrize("files", [["20180101.gkg.csv", "20180102.gkg.csv"], ["source_file=20180101.gkg.csv/part-0", "20180102.gkg.csv/part-1"],
                                   ["20180101.gkg.csv", "source_file=20180102.gkg.csv/part-0"], []])
def test_only_matching_files_and_folders_of_parts_are_read(spark, scratch, files, others):
    put(scratch, "20190101.gkg.csv", *files, *others)
    found = read_feed_files(spark, scratch, "2018*.gkg.csv").collect()
    assert sorted(map(tuple, found)) == sorted((f"2018010{i}.gkg.csv", name) for i, name in enumerate(files, 1))


def test_names_of_source_files_take_no_search_of_the_path_per_line(spark, scratch, capsys):
    put(scratch, "20180101.gkg.csv")
    read_feed_files(spark, scratch).explain()
    assert "regexp" not in capsys.readouterr().out
