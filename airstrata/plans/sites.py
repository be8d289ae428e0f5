"""Jobs that process the file archives of multiple sites at once.

Each site has its own bronze and silver directories, written by one stage and read by the next. There
are many small sites, so history and reports store the site as a column instead of partitioning by it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import (
    DEFAULT_ZONE,
    date_partition_path,
    format_file_timestamps,
    to_local_time,
)
from airstrata.functions.documents import json_object, json_type, split_json_object
from airstrata.operators import archives, cleaning, flatten, reports, responses
from airstrata.operators.batches import collect_dates
from airstrata.operators.rows import repartition_if_needed, with_column_evaluated_once
from airstrata.plans import ingest, load, report
from airstrata.schemas import (
    INT,
    OBSERVATION_FIELDS,
    SITE_SILVER_SCHEMA,
    STRING,
    schema,
)
from airstrata.session import cached, materialize, run_concurrently
from airstrata.sources import files
from airstrata.sources.gold import GoldStore
from airstrata.sources.quarantine import Quarantine
from airstrata.sources.service import ServiceConfig, fetch_responses
from airstrata.sources.site_folders import (
    write_files_if_absent,
    list_files,
    site_path,
    with_content,
)
from airstrata.sources.stored import Table

SOURCE_COLUMNS = {"site": STRING, "path": STRING, "record_pos": INT}


def ingest_site_locations(
    configs: DataFrame,
    service: ServiceConfig,
    run_utc: datetime,
    root: str,
    quarantine: Quarantine,
    zone: str = DEFAULT_ZONE,
) -> None:
    """Call the API for every configured location and write one bronze file per site.

    Each envelope includes its full config entry. Skipped entries are quarantined. Sites without a
    valid location list or without any envelopes are also quarantined and get no file.
    """
    locations = ingest.build_locations(configs, quarantine)
    positions = locations.select("location_id", "site", "entry_pos")
    response_log = materialize(fetch_responses(locations, service, run_utc, zone))
    start_time = to_local_time(F.lit(run_utc.isoformat()).cast("timestamp_ntz"), zone)
    with cached(responses.resolve_calls(responses.with_outcome(response_log))) as calls:
        skipped = responses.skipped_locations(
            calls, locations, responses.get_run_times(response_log)
        )
        skipped = skipped.join(positions, "location_id")
        quarantine.add(
            "skipped_entries", skipped.withColumn("batch_date", start_time.cast("date"))
        )

        pairs = responses.get_complete_pairs(calls, locations).join(
            positions, "location_id"
        )
        quarantine.write(
            "sites_without_envelopes", configs.join(pairs, "site", "left_anti")
        )
        envelopes = _concat_in_order(responses.build_envelope(), "entry_pos", ",\n")
        content = F.printf(F.lit("[\n%s\n]\n"), envelopes)
        arrays = pairs.groupBy("site").agg(content.alias("content"))
        filename = F.printf(
            F.lit("raw_weather_data_%s.json"),
            format_file_timestamps(start_time)["bronze_stamp"],
        )
        write_files_if_absent(
            arrays.withColumn("path", site_path(F.lit("bronze"), filename)), root
        )


def transform_newest_files(
    archive: DataFrame, root: str, quarantine: Quarantine, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Transform each site's latest bronze file to CSV in `<root>/<site>/silver`, and return the rows.

    An unreadable file fails only its own site, with no fallback to an older file. Silver filenames
    are derived from the source file, so reprocessing a bronze file is idempotent.
    """
    latest_files = with_content(
        archives.get_latest_files(archives.bronze_files(archive), ["site"])
    )
    with (
        cached(archives.parse_arrays(latest_files)) as arrays,
        cached(
            flatten.parse_envelopes(archives.explode_array_records(arrays))
        ) as parsed,
    ):
        rows = cleaning.to_silver(
            flatten.filter_well_formed(parsed), zone, "path", "record_pos"
        )
        rows = materialize(rows.select(*SITE_SILVER_SCHEMA.names, "modified_utc"))
        timestamped = cleaning.add_processing_time(parsed, zone)
        malformed_records = flatten.malformed(
            timestamped, [*SOURCE_COLUMNS, "batch_date"]
        )
        files_without_rows = arrays.dropna(subset="elements").join(
            rows.select("path"), "path", "left_anti"
        )
        run_concurrently(
            archive.sparkSession,
            lambda: quarantine.write(
                "unreadable_files", archives.find_malformed_files(arrays)
            ),
            lambda: quarantine.write("files_without_survivors", files_without_rows),
            lambda: quarantine.add("malformed_elements", malformed_records),
            lambda: write_files_if_absent(_to_silver_csv_files(rows), root),
        )
    return rows.select(SITE_SILVER_SCHEMA.names)


def load_newest_files(archive: DataFrame, table: Table) -> int:
    """Append each site's latest silver file for its most recent date, and return the row count."""
    latest_files = archives.get_latest_files(
        archives.silver_files(archive), ["site"], F.desc("batch_date")
    )
    return load.append(archives.parse_csv_records(with_content(latest_files)), table)


def report_from_files(archive: DataFrame, output_dir: str) -> GoldStore:
    """Write both reports for every site and date from that date's latest silver file.

    If that file has no records, the site has no report for the date. Other sites are unaffected.
    """
    silver_files = archives.silver_files(archive)
    latest_files = with_content(
        archives.get_latest_files(silver_files, ["site", "batch_date"])
    )
    rows = archives.parse_csv_records(latest_files).withColumnRenamed(
        "record_pos", "record_id"
    )
    gold = GoldStore(archive.sparkSession, output_dir, by_site=True)
    report.publish(rows, gold, replacing=reports.with_report_date(silver_files))
    return gold


def bronze_to_gold(
    archive: DataFrame,
    root: str,
    history: Table,
    gold_dir: str,
    quarantine: Quarantine,
    zone: str = DEFAULT_ZONE,
) -> GoldStore:
    """Run transform, load and report for the archive's sites, passing data between stages as files.

    Only dates for which the transform produced rows are loaded and reported, and no file is loaded
    twice.
    """
    dates = transform_newest_files(archive, root, quarantine, zone).select(
        "site", "batch_date"
    )
    silver_files = archives.silver_files(
        list_files(archive.sparkSession, root, "silver")
    )
    silver_files = materialize(
        silver_files.join(dates.distinct(), dates.columns, "left_semi")
    )

    loaded_paths = history.read(collect_dates(silver_files)).select("path").distinct()
    latest_files = archives.get_latest_files(silver_files, ["site"])
    load_newest_files(latest_files.join(loaded_paths, "path", "left_anti"), history)
    return report_from_files(silver_files, gold_dir)


def migrate_bronze(
    archive: DataFrame, output_dir: str, quarantine: Quarantine
) -> DataFrame:
    """Convert all bronze arrays to JSON Lines in a new `output_dir`, and return the written records.

    Every element is preserved verbatim, even if malformed, with its file, position and JSON type.
    """
    with cached(
        archives.parse_arrays(_ensure_content(archives.bronze_files(archive)))
    ) as arrays:
        header = F.struct(*SOURCE_COLUMNS, json_type("envelope").alias("json_kind"))
        lines = archives.explode_array_records(arrays).select(
            json_object(header, envelope="envelope")
        )
        lines.write.text(output_dir)
        quarantine.write("unreadable_files", archives.find_malformed_files(arrays))

    record = split_json_object(
        "value", schema(**SOURCE_COLUMNS, json_kind=STRING), "envelope"
    )
    written_lines = archive.sparkSession.read.text(output_dir)
    return with_column_evaluated_once(written_lines, "record", record).select(
        "record.*"
    )


def migrate_silver(
    archive: DataFrame, output_dir: str, quarantine: Quarantine
) -> DataFrame:
    """Compact all silver files into one Parquet table partitioned by date, and return it."""
    records = archives.parse_csv_records(
        _ensure_content(archives.silver_files(archive))
    )
    files.overwrite_partitions(
        records.select(SITE_SILVER_SCHEMA.names), output_dir, ["batch_date"]
    )
    quarantine.write("stray_files", archives.find_unmatched_files(archive))
    return files.read_partitioned(archive.sparkSession, output_dir, SITE_SILVER_SCHEMA)


def _ensure_content(archive: DataFrame) -> DataFrame:
    return (
        repartition_if_needed(archive)
        if "content" in archive.columns
        else with_content(archive)
    )


def _to_silver_csv_files(rows: DataFrame) -> DataFrame:
    """Build the `path` and `content` of one CSV per bronze file. The source file bounds its size."""
    line = F.to_csv(F.struct(*OBSERVATION_FIELDS), files.CSV_WRITE_OPTIONS)
    header = F.lit(",".join(OBSERVATION_FIELDS))
    content = F.concat_ws(
        "\n", header, _concat_in_order(line, "record_pos", "\n"), F.lit("")
    )
    timestamp = format_file_timestamps("processed_timestamp")["silver_stamp"]
    filename = F.printf(
        F.lit("clean_weather_data_%s_%08x.csv"),
        timestamp,
        F.hash("path", "modified_utc"),
    )
    by_source_file = rows.groupBy(
        "site", "path", "modified_utc", "batch_date", "processed_timestamp"
    )
    path = site_path(F.lit("silver"), date_partition_path("batch_date"), filename)
    return by_source_file.agg(content.alias("content")).withColumn("path", path)


def _concat_in_order(text: Column, order_by: str, separator: str) -> Column:
    ordered = F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))
    return F.array_join(ordered["text"], separator)
