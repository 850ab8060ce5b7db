import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    ascii_lower,
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    split_words,
)
from zonekit.llm import jobs
from zonekit.llm.components import connected_components
from zonekit.llm.simhash import group_near_duplicates, link_fingerprints


def expected_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    starts = range(max(1, len(words) - 2) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def close_pairs(values, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    roots = expected_components(values, close_pairs(values, 3))
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return sorted_rows(
        (i, f"{value:016x}", min_doc_ids.get(roots[value])) for i, value in fingerprints
    )


def test_edge_case_fingerprints_and_groups_match_brute_force(spark, odd_corpus):
    actual = jobs.near_duplicate_groups(spark, odd_corpus).collect()
    assert sorted_rows(row[:3] for row in actual) == expected_duplicate_groups(
        edge_case_rows()
    )


def test_groups_near_duplicates_transitively_and_keeps_one_per_group(spark):
    words = split_words(generate_text(1, 2_000))
    edit_chain = [(500 - i, " ".join(words[i:])) for i in range(0, 60)]
    rows = [
        *edit_chain,
        *((i, generate_text(i % 5).upper()) for i in range(30)),
        (99, generate_text(0)),
    ]
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert sorted_rows(row[:3] for row in actual) == expected_duplicate_groups(rows)
    assert {row.doc_id for row in actual if row.kept} == {
        row.component_id for row in actual
    }
    assert len({row.fingerprint for row in actual}) > len(
        {row.component_id for row in actual}
    )


@pytest.mark.parametrize("distance, cell_size", [(3, 2_048), (3, 12), (1, 2), (4, 60)])
def test_fingerprint_components_match_all_pairs_comparison(spark, distance, cell_size):
    rng = random.Random(distance)
    values = {0, -1, 1, -(2**63), 2**63 - 1}
    for variable_bits in (range(64), range(12), range(40, 64), range(0, 64, 5)):
        center = rng.getrandbits(64)
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(variable_bits, rng.randint(1, 7))
            )
            values.add((center ^ flip_mask) - 2**63)
    df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    ).coalesce(1)
    edges = link_fingerprints(df, distance, cell_size).distinct().collect()
    assert expected_components(values, edges) == expected_components(
        values, close_pairs(values, distance)
    )


def test_connected_components_finds_min_node_of_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((5_000, leaf) for leaf in range(1_000, 3_000)),
        (-4, -4),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    star_roots = dict.fromkeys([*range(1_001, 3_000), 5_000], 1_000)
    assert sorted(roots) == sorted(
        (dict.fromkeys(range(1, 100), 0) | star_roots).items()
    )


def test_signatures_and_documents_are_not_broadcast(spark, odd_corpus, written_plans):
    jobs.near_duplicate_groups(spark, odd_corpus).write.format("noop").mode(
        "append"
    ).save()
    joins = re.findall(
        r"(\w+Join).*\nLeft keys.*\b(variant|_salt)#", "".join(written_plans)
    )
    assert set(joins) == {("SortMergeJoin", "variant"), ("SortMergeJoin", "_salt")}
