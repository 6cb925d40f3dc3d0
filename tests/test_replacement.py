"""Compaction and archiving, also when a run is stopped before or after any of its writes."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from airshed.schemas import LANDED_RESPONSES
from airshed.session import fresh_folder
from airshed.sources.archive import archive_responses, read_archive, read_landing, store_landing
from tests.builders import at


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, write, after):
    """Make the given write fail, before it begins or once it is done."""
    real, seen = DataFrameWriter.parquet, []

    def parquet(self, *args, **options):
        seen.append(1)
        if len(seen) == write and not after:
            raise Stopped
        real(self, *args, **options)
        if len(seen) == write:
            raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    return seen


def _rows(df):
    return sorted(map(str, df.collect()))


def _landed(spark, ids):
    rows = [(i, 1, 7, 1.0, 2.0, "u", at(i - 72), at(i), 200, '{"broken', at(500 - i)) for i in ids]
    return spark.createDataFrame(rows, LANDED_RESPONSES)


def _places(spark, landing, archive):
    return sorted(r[0] for r in read_landing(spark, landing).collect()), sorted(r[0] for r in read_archive(spark, archive, landing).collect())


def test_archived_responses_are_kept_once_and_unchanged(spark):
    root = fresh_folder(spark, "responses")
    landing, archive = f"{root}/landing", f"{root}/archive"
    store_landing(_landed(spark, [*range(0, 96, 5), 5, 5, 90]), landing)
    moved = archive_responses(spark, landing, archive, F.lit(at(50)))
    assert _rows(moved) == _rows(_landed(spark, range(0, 50, 5)))
    assert _places(spark, landing, archive) == (sorted([*range(50, 96, 5), 90]), list(range(0, 50, 5)))
    store_landing(_landed(spark, [5, 7]), landing)  # one lands again, one late
    archive_responses(spark, landing, archive, F.lit(at(50)))
    assert _places(spark, landing, archive) == (sorted([*range(50, 96, 5), 90]), sorted([*range(0, 50, 5), 7]))
    archive_responses(spark, landing, archive, F.lit(at(50) + dt.timedelta(days=99)))
    assert _places(spark, landing, archive) == ([], sorted([*range(0, 96, 5), 7]))


@pytest.mark.parametrize("after", [False, True])
def test_stopped_move_is_finished_by_the_next(spark, monkeypatch, after):
    for write in range(1, 6):
        root = fresh_folder(spark, "responses")
        landing, archive = f"{root}/landing", f"{root}/archive"
        store_landing(_landed(spark, range(0, 60, 10)), landing)
        with monkeypatch.context() as patch:
            _stop_at(patch, write, after)
            with pytest.raises(Stopped):
                archive_responses(spark, landing, archive, F.lit(at(30)))
        left, gone = _places(spark, landing, archive)
        assert sorted(left + gone) == list(range(0, 60, 10)), "each response is in one place at any time"
        archive_responses(spark, landing, archive, F.lit(at(30)))
        assert _places(spark, landing, archive) == ([30, 40, 50], [0, 10, 20])
