import logging
from datetime import date, timedelta

import pytest

from airstrata.operators import reports
from airstrata.plans import report
from tests.compare import assert_same_rows
from tests.samples import DAY, NAN, read_data_files, silver

NEXT_DAY = date(2026, 1, 6)


@pytest.fixture
def rows(spark):
    columns = ("city", "country", "temperature_c", "pm2_5_level", "co_level")
    snapshot = [
        ("A", "XC", 10.0, 55.0, 4400.0),
        ("B", "XC", 10.25, 60.0, 9401.0),
        ("D", "NA", 20.0, 35.0, None),
        ("C", "NA", 30.0, 35.0, 100.0),
        ("E", "", 19.5, NAN, None),
        ("F", "Unknown", 9.5, None, NAN),
    ]
    older_row = {"batch_id": 0, "pm2_5_level": 500.0}
    return silver(
        spark, older_row, *(dict(zip(columns, values)) for values in snapshot)
    )


def read_report_lines(gold, report_name):
    ((path, text),) = read_data_files(f"{gold.folder}/{report_name}").items()
    assert path.startswith(f"report_date={DAY}/")
    return text.splitlines()


def test_reports_contain_latest_snapshot(rows, lake, caplog):
    with caplog.at_level(logging.INFO, "airstrata"):
        report.report(rows.repartition(4), lake.gold)
    assert read_report_lines(lake.gold, "ranking") == [
        "city,country,pm2_5_level,pm25_label,co_level,co_label,no2_level,no2_label,"
        "o3_level,o3_label,temperature_c,weather_label",
        "B,XC,60.0,Peligrosa,9401.0,Dañina,,Desconocido,,Desconocido,10.25,Fresco",
        "A,XC,55.0,Dañina,4400.0,Moderada,,Desconocido,,Desconocido,10.0,Fresco",
        "C,NA,35.0,Moderada,100.0,Buena,,Desconocido,,Desconocido,30.0,Caluroso",
        "D,NA,35.0,Moderada,,Desconocido,,Desconocido,,Desconocido,20.0,Agradable",
        'E,"",,Desconocido,,Desconocido,,Desconocido,,Desconocido,19.5,Fresco',
    ]
    assert read_report_lines(lake.gold, "summary") == [
        ",country,temperature_c,pm2_5_level,pm10_level,humidity_pct,co_level,no2_level,o3_level",
        "0,NA,25.0,35.0,,,100.0,,",
        "1,Unknown,9.5,,,,,,",
        "2,XC,10.12,57.5,,,6900.5,,",
    ]
    assert "2026-01-05 | 2 | XC | 10.12" in caplog.text


def test_rerun_overwrites_only_its_date_partition(spark, rows, lake):
    report.report(rows, lake.gold)
    first_day_files = read_data_files(lake.gold.folder)
    for city in ("Early", "Late"):
        updated_df = rows.union(
            silver(spark, {"batch_date": NEXT_DAY, "batch_id": 2, "city": city})
        )
        report.report(updated_df, lake.gold, [NEXT_DAY])
    assert first_day_files.items() < read_data_files(lake.gold.folder).items()
    rankings = lake.gold.read_rankings().orderBy("report_date", "place").collect()
    assert [row.city for row in rankings] == [*"BACDE", "Late"]


def test_newer_batch_without_countries_writes_header_only_summary(spark, rows, lake):
    report.report(rows, lake.gold)
    header = read_report_lines(lake.gold, "summary")[0]
    report.report(
        rows.union(silver(spark, {"batch_id": 2, "country": None})), lake.gold
    )
    assert read_report_lines(lake.gold, "summary") == [header]
    assert lake.gold.read_summaries().isEmpty()


def test_skips_report_for_date_without_rows(rows, lake):
    report.report(rows, lake.gold, [NEXT_DAY])
    assert read_data_files(lake.gold.folder) == {}


def test_reports_refresh_only_when_latest_batch_changes(rows, lake):
    lake.silver.write(rows)
    assert report.refresh_stale_reports(lake, {(DAY, 0)}) == []
    assert read_data_files(lake.gold.folder) == {}
    assert report.refresh_stale_reports(lake, {(DAY, 1)}) == [DAY]
    assert len(read_data_files(lake.gold.folder)) == 3

    for partition, expected_count in ((DAY, 1), 1), ((DAY, 0), 0):
        lake.silver.write(rows.limit(0), emptied=[partition])
        assert report.refresh_stale_reports(lake, {partition}) == [DAY]
        assert {
            len(read_report_lines(lake.gold, name)) for name in ("ranking", "summary")
        } == {1 + expected_count}


def test_writes_preview_for_every_summary_without_logging(spark, lake):
    batches = [{"batch_id": n, "batch_date": DAY + timedelta(n)} for n in range(60)]
    silver_df = silver(
        spark, *(batch | {"country": f"X{n}"} for batch in batches for n in range(7))
    )
    report.publish_summaries(reports.with_report_date(silver_df), lake.gold)
    expected = [(batch["batch_date"], f"X{n}") for batch in batches for n in range(5)]
    assert_same_rows(
        lake.gold.read_previews().select("report_date", "country"), expected
    )


def test_ranking_limit_is_applied_before_shuffle(rows, capsys):
    reports.build_ranking(reports.with_report_date(rows)).explain()
    assert "row_number(), 5, Partial" in capsys.readouterr().out
