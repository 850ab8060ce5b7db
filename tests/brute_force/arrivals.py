"""Reference implementations of the ingestion jobs, processing notifications object by object."""

from tests.brute_force import files as lake
from tests.brute_force.documents import get_failure_reason, output_keys
from tests.support import connect_duckdb, fetch_dicts
from zonekit.expected_sql import load_expected_sql


def _expected_outcomes(data_dir):
    connection = connect_duckdb(data_dir)
    queries = load_expected_sql()
    notifications = fetch_dicts(connection, queries["decode_notifications"])
    datasets = {
        row["location"]: row
        for row in fetch_dicts(connection, queries["derive_table_names"])
    }
    files_by_id = {file.id: file for file in lake.data_files(data_dir)}
    tenants = {row["acronym"] for row in lake.table(data_dir, "tenant_registry")}
    sent_times_by_object = lake.group_by_key(
        ((row["bucket"], row["object_key"]), row["sent_at"]) for row in notifications
    )
    for (bucket, key), sent_times in sent_times_by_object.items():
        folder, _, filename = key.rpartition("/")
        file, route = files_by_id.get((bucket, key)), "none"
        if file:
            is_convertible = file.extension in ("xml", "xls", "xlsx", "md")
            route = "convert" if is_convertible else "metadata-generate"
        elif "." in folder and "-gen-raw" not in folder:
            route = "metadata-purger" if "cleanup.txt" in filename else route
            route = "access-control" if "access-config.txt" in filename else route
        if route == "none":
            outcome = "ignored"
        elif file and get_failure_reason(file):
            outcome = get_failure_reason(file)
        elif bucket.split("-s3-")[0] not in tenants:
            outcome = "unknown_tenant"
        else:
            outcome = "accepted" if file else "forwarded"
        dataset = datasets[file.location] if outcome == "accepted" else {}
        catalog_names = dataset.get("database_name"), dataset.get("table_name")
        yield (bucket, key, route, outcome), (
            file if dataset else None
        ), catalog_names, sent_times


def ingest_arrivals(data_dir):
    for (bucket, key, route, outcome), file, catalog_names, _ in _expected_outcomes(
        data_dir
    ):
        status = 200 if outcome in ("ignored", "forwarded", "accepted") else 400
        data_key = file and (output_keys(file)[0] if route == "convert" else key)
        yield bucket, key, route, outcome, status, data_key, *catalog_names


def ingest_stream(data_dir):
    files_by_partition = lake.group_by_key(
        (
            (file.location, file.path, *catalog_names),
            (file.extension in ("xml", "xlsx"), sent_times),
        )
        for _, file, catalog_names, sent_times in _expected_outcomes(data_dir)
        if file
    )
    for partition, files in files_by_partition.items():
        timestamps = [sent_at for _, sent_times in files for sent_at in sent_times]
        yield *partition, len(files), sum(
            is_converted for is_converted, _ in files
        ), *lake.min_max(timestamps)
