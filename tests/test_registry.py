"""Cities file, registry seeding and identity resolution on hand-built rows."""

import os
import tempfile

import pytest

from airshed.operators import registry
from airshed.operators.common import global_positions

LINES = "line_no long, city string, country_code string, state string"
REGISTRY = "city_id long, city string, country_code string, state string, is_active boolean"


def test_normalise_strips_unicode_space_keeps_case_and_na(spark):
    rows = [(1, "　 Lake X\t\r\n", " NA ", "  "), (2, "lake X", "na", None), (3, "\x1c", "US", "CA")]
    out = registry.normalize_lines(spark.createDataFrame(rows, LINES)).orderBy("line_no").collect()
    assert [tuple(r) for r in out] == [(1, "Lake X", "NA", None), (2, "lake X", "na", None), (3, None, "US", "CA")]
    again = registry.normalize_lines(registry.normalize_lines(spark.createDataFrame(rows, LINES)))
    assert sorted(again.collect()) == sorted(out)


def test_blank_and_missing_values_are_rejected(spark):
    rows = [(1, "Toronto", "CA", "ON"), (2, "", "US", "CA"), (3, "   ", "GB", ""), (4, "Paris", "  ", None),
            (5, "Lagos", "NG", None), (6, None, "AU", "NSW"), (7, "Windhoek", "NA", None)]
    valid, rejects = registry.split_valid(spark.createDataFrame(rows, LINES))
    assert sorted(r.city for r in valid.collect()) == ["Lagos", "Toronto", "Windhoek"]
    assert sorted((r.line_no, r.missing) for r in rejects.collect()) == [
        (2, "city"), (3, "city"), (4, "country_code"), (6, "city")]


def test_seeding_twice(spark):
    lines = spark.createDataFrame([(1, "Toronto", "CA", "ON"), (2, "Toronto", "CA", "ON"), (3, "Paris", "FR", None),
                                   (4, "", "US", "CA")], LINES)
    empty = spark.createDataFrame([], REGISTRY)
    assert tuple(registry.seed_report(lines, empty).first()) == (2, 0, 1)
    seeded = registry.seed_cities(lines, empty)
    assert sorted((r.city_id, r.city, r.is_active) for r in seeded.collect()) == [
        (1, "Toronto", True), (2, "Paris", True)]
    assert tuple(registry.seed_report(lines, seeded).first()) == (0, 2, 1)
    assert registry.seed_cities(lines, seeded).count() == 2


def test_inactive_cities_count_as_existing_and_stay_inactive(spark):
    lines = spark.createDataFrame([(1, "Gone", "US", None), (2, "New", "US", None)], LINES)
    reg = spark.createDataFrame([(5, "Gone", "US", None, False)], REGISTRY)
    out = sorted(tuple(r) for r in registry.seed_cities(lines, reg).collect())
    assert out == [(5, "Gone", "US", None, False), (6, "New", "US", None, True)]


def test_full_identity_including_state_resolves_ids(spark):
    lines = spark.createDataFrame([(1, "Portland", "US", "OR"), (2, "Portland", "US", "ME"),
                                   (3, "Portland", "US", None), (4, "Nowhere", "US", None)], LINES)
    reg = spark.createDataFrame([(1, "Portland", "US", "OR", True), (2, "Portland", "US", "ME", True),
                                 (3, "Portland", "US", None, True), (9, "Portland", "US", "OR", True)], REGISTRY)
    out = {(r.state, r.city): r.city_id for r in registry.resolve_city_ids(lines, reg).collect()}
    assert out == {("OR", "Portland"): 1, ("ME", "Portland"): 2, (None, "Portland"): 3, (None, "Nowhere"): None}
    with pytest.raises(Exception, match="Nowhere"):
        registry.cities_to_process("file", reg, lines).collect()


def test_first_line_order(spark):
    lines = spark.createDataFrame([(5, " A", "X", None), (2, "B", "X", None), (9, "A ", "X", None)], LINES)
    out = sorted((r.first_line, r.city) for r in registry.distinct_cities(lines).collect())
    assert out == [(2, "B"), (5, "A")]


def test_csv_reader_requires_columns_and_defaults_state(spark):
    folder = tempfile.mkdtemp(prefix="cities-")
    ok = os.path.join(folder, "ok.csv")
    with open(ok, "w") as fh:
        fh.write("city,country_code,notes\nToronto,CA,x\n Windhoek ,NA,\n")
    rows = registry.read_city_csv(spark, ok).orderBy("line_no").collect()
    assert [(r.city, r.country_code, r.state) for r in rows] == [("Toronto", "CA", None), (" Windhoek ", "NA", None)]
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("city,state\nToronto,ON\n")
    with pytest.raises(ValueError, match="country_code"):
        registry.read_city_csv(spark, bad)
    with pytest.raises(Exception):
        registry.read_city_csv(spark, os.path.join(folder, "missing.csv")).collect()


def test_global_positions_match_a_single_sort(spark):
    df = spark.range(0, 500).selectExpr("id", "cast(id % 17 as int) as k")
    from pyspark.sql import functions as F
    out = global_positions(df.repartition(7), [F.col("k").desc(), F.col("id").asc()]).collect()
    expected = sorted(df.collect(), key=lambda r: (-r.k, r.id))
    assert [r.id for r in sorted(out, key=lambda r: r.position)] == [r.id for r in expected]
    assert sorted(r.position for r in out) == list(range(1, 501))
