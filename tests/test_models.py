import json
from decimal import Decimal
from random import Random

import pytest

from tests.handmade import populate_lake
from tests.support import (
    TinyLake,
    assert_matches_sql,
    assert_same_rows,
    day,
    stopping_before_commit,
    to_sorted_tuples,
)
from zonekit.expected_sql import load_expected_sql
from zonekit.operators import hierarchy
from zonekit.operators.deployment import Model
from zonekit.operators.integrity import IntegrityError
from zonekit.plans import curation, modelling, vault


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    lake = TinyLake(spark, tmp_path_factory.mktemp("filled"))
    populate_lake(lake)
    return lake


def assert_functional_dependency(df, key, *columns, both_ways=True):
    pairs = {(row[0], row[1:]) for row in to_sorted_tuples(df, key, *columns)}
    keys, values = map(set, zip(*pairs))
    assert None not in keys and len(keys) == len(pairs)
    assert not both_ways or len(values) == len(pairs)


def test_curation_registers_valid_trades_and_quarantines_invalid_trades(tiny):
    base_trade = dict(
        account_id=1,
        ticker="a",
        side="buy",
        units=1,
        traded_at=day(2),
        settle_on="2024-02-01",
    )
    base_trade |= dict(gross=Decimal(1), net=Decimal(1))
    invalid_revision = dict(trade_id=2, revision=2, units=0)
    tiny.add(
        "fund_trades",
        base_trade,
        base_trade | dict(trade_id=1),
        base_trade | dict(trade_id=2),
        base_trade | invalid_revision,
    )
    for _ in range(2):
        tiny.run(curation.curate_trades)
    curated_df = tiny.lake.database("curated").read("trades")
    assert to_sorted_tuples(curated_df, "trade_id", "ticker", "trade_month") == [
        (1, "A", "2024-02")
    ]
    quarantine_df = tiny.lake.screened_table("curated/trades").quarantine()
    assert to_sorted_tuples(quarantine_df, "trade_id", "reason") == [
        (None, "missing_trade_id"),
        (2, "bad_units"),
    ]


@pytest.mark.parametrize(
    ("job", "stopped_at"),
    [
        (curation.merge_account_changes, "accounts"),
        (vault.build_data_vault, "sat_contact"),
        (vault.load_vault_hubs, "hub_fund"),
        (vault.load_vault_links, "link_trade"),
    ],
)
def test_interrupted_and_repeated_incremental_loads_match_full_load(
    filled, job, stopped_at
):
    full_load_rows = to_sorted_tuples(filled.query(job, cutoffs=()))
    with stopping_before_commit(stopped_at):
        filled.run(job)
    assert_same_rows(
        filled.run(job, cutoffs=("2024-02-01", "2024-06-01")), full_load_rows
    )
    assert_same_rows(filled.run(job), full_load_rows)


def test_vault_hash_keys_map_one_to_one_to_business_keys(filled):
    links_df = filled.run(vault.load_vault_links, cutoffs=())
    hubs_df = filled.run(vault.load_vault_hubs, cutoffs=())
    assert_functional_dependency(hubs_df, "hub_key", "hub", "business_key")
    assert_functional_dependency(
        links_df, "link_key", "trade_id", "account_id", "ticker"
    )
    for hub_ref in vault.TRADE_LINK:
        assert_functional_dependency(links_df, hub_ref.key_column, hub_ref.column)
        non_null_df = links_df.dropna(subset=hub_ref.column)
        assert set(to_sorted_tuples(non_null_df, hub_ref.key_column)) <= set(
            to_sorted_tuples(hubs_df, "hub_key")
        )
    filled.run(vault.build_data_vault, cutoffs=())
    for name, satellite in vault.SATELLITES.items():
        assert_functional_dependency(
            filled.stored(f"crm_vault/sat_{name}"), "hub_key", "account_id"
        )
        assert_functional_dependency(
            filled.stored(f"crm_vault/sat_{name}"), "hash_diff", *satellite.attributes
        )


def test_star_surrogate_keys_are_stable_and_identify_one_dimension_member(filled):
    fact_df = filled.run(modelling.build_star_schema)
    assert_functional_dependency(fact_df, "fund_key", "ticker")
    matched_df = fact_df.filter("account_known")
    assert_functional_dependency(
        matched_df, "account_key", "account_id", "segment", "country", both_ways=False
    )
    assert (
        fact_df.filter("NOT account_known").select("account_key").distinct().count()
        == 1
    )
    assert_functional_dependency(filled.stored("star/dim_fund"), "fund_key", "ticker")
    assert to_sorted_tuples(
        filled.run(modelling.build_star_schema)
    ) == to_sorted_tuples(fact_df)


@pytest.mark.parametrize(
    "job",
    [
        modelling.build_star_schema,
        modelling.build_normalized_model,
        modelling.build_hierarchy_bridge,
        modelling.rollup_account_hierarchy,
        curation.model_integrity_tests,
    ],
)
def test_job_matches_expected_sql_with_auto_broadcast_disabled(
    filled, session_settings, job
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sql = load_expected_sql(partial=True)[job.__name__]
    assert_matches_sql(filled.query(job), filled.data_dir, sql)


def test_hierarchies_with_long_chains_and_cycles_of_any_length(spark):
    rng = Random(0)
    ids = iter(rng.sample(range(10_000), 2_000))
    parents = {}
    for cycle in (0, 1, 2, 3, 4, 16, 33):
        chain = [next(ids) for _ in range(cycle + 70)]
        parents |= dict(zip(chain, [*chain[1:], chain[-cycle] if cycle else -1]))
        parents |= {next(ids): rng.choice(chain) for _ in range(20)}
    expected_ancestors, expected_roots = [], []
    for node in parents:
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent not in path:
            path.append(parent)
        expected_ancestors += [
            (node, ancestor, depth) for depth, ancestor in enumerate(path)
        ]
        cycle = path[path.index(parent) :] if parent in path else []
        expected_roots.append((node, min(cycle, default=path[-1]), bool(cycle)))
    nodes_df = spark.createDataFrame(parents.items(), "id bigint, up bigint")
    links_df = hierarchy.build_parent_links(nodes_df, "id", "up")
    assert_same_rows(hierarchy.find_roots(links_df), expected_roots)
    assert_same_rows(
        hierarchy.find_ancestors(links_df).select("node", "ancestor", "depth"),
        expected_ancestors,
    )


def test_declarative_models_match_models_built_in_code(filled):
    report_df = filled.run(modelling.deploy_described_model)
    star_stages = dict(
        to_sorted_tuples(
            report_df.filter("model = 'trading_star'"), "table_name", "stage_no"
        )
    )
    assert star_stages == {
        "trades": 1,
        "dim_account": 1,
        "dim_date": 2,
        "dim_fund": 2,
        "fact_trade": 3,
    }
    reference_tables = {
        ("trading_star", "fact_trade"): (
            modelling.build_star_schema,
            "star/fact_trade",
        ),
        ("fund_entities", "fund"): (
            modelling.build_normalized_model,
            "normalized/fund",
        ),
        ("account_vault", "sat_profile"): (
            vault.build_data_vault,
            "crm_vault/sat_profile",
        ),
    }
    for (model, name), (job, reference_table) in reference_tables.items():
        filled.run(job)
        deployed_df = filled.lake.database(model).read(name)
        assert to_sorted_tuples(deployed_df) == to_sorted_tuples(
            filled.stored(reference_table), *deployed_df.columns
        )


def test_redeploying_vault_preserves_earlier_loads(tiny):
    hub = dict(
        kind="hub", hub="trade", sources=[dict(source="fund_trades", keys=["trade_id"])]
    )
    model = Model.from_json(json.dumps(dict(name="mine", tables=dict(hub=hub))))
    for trade_id in (7, 8):
        tiny.add("fund_trades", dict(trade_id=trade_id))
        model.deploy(tiny.lake)
    hub_df = tiny.lake.database("mine").read("hub")
    assert to_sorted_tuples(hub_df, "business_key", "load_no") == [("7", 1), ("8", 2)]


def test_model_failing_integrity_test_is_not_registered(tiny, tmp_path):
    tiny.add("fund_trades", dict(side="HOLD"))
    tests = [dict(column="side", accepted=["BUY", "SELL"])]
    tables = dict(sides=dict(kind="staging", source="fund_trades", tests=tests))
    (tmp_path / "mine.json").write_text(json.dumps(dict(name="mine", tables=tables)))
    with pytest.raises(IntegrityError, match="sides"):
        tiny.run(modelling.deploy_described_model, model_dir=str(tmp_path))
    assert tiny.lake.database("mine").table_names() == []


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ({"a": dict(kind="cube", source="fund_trades")}, "kind"),
        ({"a": dict(kind="staging", source="nowhere")}, "nowhere"),
        ({"a": dict(kind="entity", source="fund_trades")}, "key"),
        ({"../a": dict(kind="staging", source="fund_trades")}, "letters"),
        (
            {
                "a": dict(kind="staging", source="b"),
                "b": dict(kind="staging", source="a"),
            },
            "cycle",
        ),
    ],
)
def test_invalid_model_definitions_are_rejected(tables, complaint):
    with pytest.raises(ValueError, match=complaint):
        Model.from_json(json.dumps(dict(name="mine", tables=tables)))
