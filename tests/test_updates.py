"""Updates of the published incident table."""

import os

import pytest

from blotter.plans.updates import NUMBERS_PER_PART, merge_report_updates, publish_reports, read_reports
from blotter.sources.snapshots import publish_snapshot, read_snapshot
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_FIELDS, schema_of


def reports(spark, *rows):
    """Made-up reports with a number and a status."""
    base = dict.fromkeys(INCIDENT_COLUMNS)
    made = [base | {"dr_no": n, "status": s} for n, s in rows]
    return spark.createDataFrame([tuple(r.values()) for r in made], schema_of(INCIDENT_FIELDS))


def changes(df):
    return sorted((r.dr_no or 0, r.status or "", r.change) for r in df.collect())


def test_update_replaces_whole_reports_and_can_be_repeated(spark, tmp_path):
    table = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        read_reports(spark, table)
    publish_reports(reports(spark, (1, "IC"), (1, "IC"), (2, "IC"), (2, "AO"), (None, "IC")), table)
    update = reports(spark, (2, "AA"), (2, None), (3, "AA"), (3, "AA"), (None, "AA"))
    expected = [(0, "AA", "added"), (0, "IC", "kept"), (1, "IC", "kept"), (2, "", "replaced"),
                (2, "AA", "replaced"), (3, "AA", "added")]
    assert changes(merge_report_updates(spark, table, update)) == expected
    first = sorted(map(str, read_reports(spark, table).collect()))
    assert len(first) == len(expected)
    merge_report_updates(spark, table, update)
    assert sorted(map(str, read_reports(spark, table).collect())) == first


def test_update_leaves_other_years_files_alone(spark, tmp_path):
    table, year = f"{tmp_path}/table", NUMBERS_PER_PART
    publish_reports(reports(spark, (year, "IC"), (2 * year, "IC"), (2 * year + 1, "IC")), table)
    before = {r.part: r.folder for r in read_snapshot(spark, table).collect()}
    got = merge_report_updates(spark, table, reports(spark, (2 * year, "AA"), (3 * year, "AA")))
    assert changes(got) == [(year, "IC", "kept"), (2 * year, "AA", "replaced"), (2 * year + 1, "IC", "kept"), (3 * year, "AA", "added")]
    after = {r.part: r.folder for r in read_snapshot(spark, table).collect()}
    assert after.keys() == {1, 2, 3} and after[1] == before[1] and after[2] != before[2]
    again = merge_report_updates(spark, table, reports(spark))
    assert {r.change for r in again.collect()} == {"kept"} and again.count() == 4


def test_stopped_write_is_not_read(spark, tmp_path):
    table = f"{tmp_path}/table"
    publish_snapshot(reports(spark, (1, "IC")), table)
    os.makedirs(f"{table}/snapshot-000000002-stopped/_temporary")
    assert read_snapshot(spark, table).count() == 1
    publish_snapshot(reports(spark, (1, "IC"), (2, "IC")), table)
    assert read_snapshot(spark, table).count() == 2
