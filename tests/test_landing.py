"""Landing-file parsing on hand-written lines, including broken ones."""

from __future__ import annotations

import os
import tempfile

import pytest

from aerolag.layout import LAYOUT_HEADER
from aerolag.sources.landing_load import IncrementalLandingLoad

GOOD = "2007,3,9,5,805,800,1001,1000,AA,12,N123AA,116,120,100,1,5,AAA,BBB,500,5,11,0,,0,NA,NA,NA,NA,NA"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def _stored(rows) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="names-"), "rows")
    rows.write.parquet(path)
    return path


def test_incremental_load_never_loads_a_file_twice(spark):
    lines = _lines(spark, {"a.csv": [LAYOUT_HEADER, GOOD], "b.csv": [LAYOUT_HEADER, GOOD, "1,2"]})
    loader = IncrementalLandingLoad(spark, tempfile.mkdtemp(prefix="incr-"))
    assert loader.load(lines.where("file_name = 'a.csv'")) is not None
    # a run that stops before committing leaves nothing visible
    original = loader._commit
    loader._commit = lambda files, load_id: (_ for _ in ()).throw(RuntimeError("stopped"))
    try:
        loader.load(lines)
    except RuntimeError:
        pass
    loader._commit = original
    assert loader.table().count() == 1
    loader.load(lines)
    loader.load(lines)
    assert loader.table().count() == 2
    assert [r["line_number"] for r in loader.quarantine().collect()] == [3]


def test_load_resumes_after_a_stop_in_its_first_commit(spark, tmp_path):
    lines = spark.createDataFrame([("a.csv", 1, LAYOUT_HEADER), ("a.csv", 2, ",".join(["NA"] * 29))], "file_name string, line_number bigint, line string")
    load = IncrementalLandingLoad(spark, str(tmp_path / "t"))
    (tmp_path / "t" / "loaded_files").mkdir(parents=True)  # what a stopped first commit leaves
    assert load.load(lines) and load.load(lines) is None
    assert load.table().count() == 1 and load.quarantine().count() == 0
