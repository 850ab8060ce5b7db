"""Row-by-row reference implementation of saved model deployment. DuckDB evaluates expressions."""

import json
from functools import cache
from graphlib import CycleError, TopologicalSorter

import duckdb

from tests.brute_force.files import group_by_key, table
from tests.support import connect_duckdb, fetch_dicts

RAW_ID_COLUMNS = {"fund_trades": "record_id", "crm_accounts": "change_id"}
DEDUP_INDEX_BY_KIND = {"dimension": -1, "fact": -1, "entity": -1, "hub": 0, "link": 0}


def _deduplicate_by_key(spec: dict, candidates: list[dict]) -> dict[tuple, list[dict]]:
    order_columns = [*(spec.get("order") or []), "source_id"]
    candidates.sort(
        key=lambda row: [(row[name] is not None, row[name]) for name in order_columns]
    )
    rows_by_key = group_by_key(
        (tuple(row[name] for name in spec["key"]), row) for row in candidates
    )

    def select_versions(rows):
        if spec["kind"] in DEDUP_INDEX_BY_KIND:
            return [rows[DEDUP_INDEX_BY_KIND[spec["kind"]]]]
        states = [
            [row[name] for name in row if name not in order_columns] for row in rows
        ]
        return [
            row
            for row, current, previous in zip(rows, states, [None, *states])
            if current != previous
        ]

    return {
        key: select_versions(rows)
        for key, rows in rows_by_key.items()
        if None not in key
    }


def _deploy(data_dir: str, specs: dict[str, dict]):
    connection = connect_duckdb(data_dir)
    versions_by_table = {}
    schemas = {}

    def get_dependencies(name):
        referenced_tables = {
            reference["table"] for reference in specs[name].get("references") or []
        } - {name}
        return ({specs[name]["source"]} | referenced_tables) - set(RAW_ID_COLUMNS)

    get_stage = cache(
        lambda name: 1 + max(map(get_stage, get_dependencies(name)), default=0)
    )
    for name in TopologicalSorter(
        {name: get_dependencies(name) for name in specs}
    ).static_order():
        spec, resolved_count = specs[name], 0
        columns = ", ".join(
            f"{c['expression']} AS {c['name']}" for c in spec["columns"]
        )
        sql = f"""SELECT DISTINCT {columns}, {RAW_ID_COLUMNS.get(spec["source"], "source_id")} AS source_id
            FROM (FROM {spec["source"]} WHERE {spec.get("where") or "true"})"""
        schemas[name] = {
            row[0]: row[1] for row in connection.sql(f"DESCRIBE {sql}").fetchall()
        }
        assert spec["kind"] in (*DEDUP_INDEX_BY_KIND, "history", "satellite")
        assert {*spec["key"], *(spec.get("order") or [])} <= set(schemas[name])
        versions_by_table[name] = _deduplicate_by_key(
            spec, fetch_dicts(connection, sql)
        )
        rows = [
            row for versions in versions_by_table[name].values() for row in versions
        ]
        source_ids = [row["source_id"] for row in rows]
        deduplicated_sql = (
            f"FROM ({sql}) WHERE source_id IN (SELECT unnest({source_ids}::BIGINT[]))"
        )
        connection.execute(f"CREATE TABLE {name} AS {deduplicated_sql}")
        for reference in spec.get("references") or []:
            target, as_of_column = specs[reference["table"]], reference.get("at")
            valid_from_column = as_of_column and target["order"][0]
            target_types = [
                schemas[reference["table"]][c]
                for c in filter(None, [*target["key"], valid_from_column])
            ]
            assert [
                schemas[name][c]
                for c in filter(None, [*reference["columns"], as_of_column])
            ] == target_types
            for row in rows:
                versions = versions_by_table[reference["table"]].get(
                    tuple(row[c] for c in reference["columns"]), []
                )
                time_pairs = [
                    (
                        (version[valid_from_column], row[as_of_column])
                        if as_of_column
                        else (0, 0)
                    )
                    for version in versions
                ]
                resolved_count += any(
                    None not in pair and pair[0] <= pair[1] for pair in time_pairs
                )
        yield name, get_stage(name), len(rows), resolved_count


def deploy_saved_models(data_dir):
    descriptions = table(data_dir, "model_descriptions")
    descriptions = sorted(
        descriptions, key=lambda row: (row["saved_at"], row["description_id"])
    )
    for model, body in {row["model_name"]: row["body"] for row in descriptions}.items():
        try:
            specs = {spec["name"]: spec for spec in json.loads(body)["tables"]}
            yield from [(model, "deployed", *row) for row in _deploy(data_dir, specs)]
        except (AssertionError, CycleError, LookupError, ValueError, duckdb.Error):
            yield model, "invalid", None, None, None, None
