import random
import re
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
import xxhash

from stationcast.llm import queries
from stationcast.llm.components import connected_components, reduce_to_spanning_edges
from stationcast.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    find_near_duplicate_groups,
)
from stationcast.sources.tables import create_small_dataframe
from stationcast.sources.workspace import materialize
from tests.llm.support import (
    assert_preserves_columns,
    documents,
    sort_by_repr,
    generate_text,
    reference_connected_components,
    collect_sorted_tuples,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(fingerprints, max_distance):
    fingerprints = set(fingerprints)
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.fixture
def spread_out(set_option):
    """Disable partition coalescing and automatic broadcast joins to reproduce large-scale query plans."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    roots = reference_simhash_components(fingerprints.values(), 4)
    min_id_by_root = {
        roots[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_id_by_root[roots[value]])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
    assert len(min_id_by_root) < len(roots) < len(docs)


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(4, 2048), (4, 100), (1, 2048), (7, 2048), (0, 2048)]
)
def test_hamming_components_match_brute_force(spark, max_distance, bucket_rows):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    bases = [rng.getrandbits(64) for _ in range(500)]
    unsigned = bases + [
        flip_random_bits(base, max_distance + i % 2) for i, base in enumerate(bases)
    ]
    unsigned += [flip_random_bits(bases[0], 4) for _ in range(600)]
    fingerprints = [value - 2**63 for value in unsigned]
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    expected = {
        value: root
        for value, root in reference_simhash_components(
            fingerprints, max_distance
        ).items()
        if value != root
    }
    assert (
        dict(hamming_components(fingerprints_df, max_distance, bucket_rows).collect())
        == expected
    )


def test_finds_chain_and_star_components_across_partitions(spark, spread_out):
    nodes = random.Random(0).sample(range(-500, 500), 700)
    edges = [*pairwise(nodes[:40]), *((node, 999) for node in nodes[40:]), (2000, 2000)]
    roots = reference_connected_components([*nodes, 999, 2000], edges)
    actual = connected_components(
        create_small_dataframe(spark, edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_short_chain_has_single_root_for_any_node_order(spark, spread_out):
    # Run each chain separately, since any other unconverged component would force an extra iteration.
    for nodes in (
        order for order in permutations([3, 4, 5, 11]) if order[0] < order[-1]
    ):
        actual = connected_components(
            create_small_dataframe(spark, pairwise(nodes), "one bigint, other bigint")
        ).collect()
        assert sorted(actual) == [(4, 3), (5, 3), (11, 3)], nodes


def test_edge_reduction_preserves_connectivity_with_small_buffer():
    edges = np.random.default_rng(0).integers(0, 400, (300, 2))
    reduced_rows = [
        row
        for batch in reduce_to_spanning_edges(np.split(edges, 30), buffered=16)
        for row in batch.to_pylist()
    ]
    spanning_edges = [(row["node"], row["root"]) for row in reduced_rows]
    assert reference_connected_components(
        range(400), spanning_edges
    ) == reference_connected_components(range(400), edges.tolist())


def test_edge_case_rows(spark, spread_out):
    text = generate_text(1, 3000)
    long_text = generate_text(2, 250_000)
    rows = [
        (7, None),
        (5, ""),
        (6, " \t\n"),
        (8, "Two\x0bWords"),
        (9, "two words"),
        (10, "É x"),
        (11, long_text),
    ]
    rows += [
        (None, text),
        (21, text + " more"),
        (20, text),
        (20, text),
        (None, "no id at all"),
    ]
    rows += [(doc_id, "many copies of this") for doc_id in range(100, 700)]
    docs = documents(spark, rows)
    canonical_ids = [5, 5, 5, 8, 8, 10, 11, 20, 20, 20, 20, None, *[100] * 600]
    expected = [
        (doc_id, reference_simhash(text), canonical_id)
        for (doc_id, text), canonical_id in zip(rows, canonical_ids)
    ]
    actual = [
        (doc_id, value % 2**64, canonical_id)
        for doc_id, value, canonical_id in find_near_duplicate_groups(docs).collect()
    ]
    assert sort_by_repr(actual) == sort_by_repr(expected)
    for deduplicated_df in map(drop_near_duplicates, (docs, materialize(docs))):
        assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_by_repr(
            zip(set(canonical_ids))
        )
        assert_preserves_columns(deduplicated_df, docs)


def test_materialized_input_is_not_shuffled(spark, spread_out, capsys):
    materialized_df = materialize(
        documents(
            spark, [(doc_id, generate_text(doc_id % 5, 20)) for doc_id in range(60)]
        )
    )
    deduplicated_df = drop_near_duplicates(
        materialized_df.filter("doc_id > 0").select("doc_id", "text")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == list(zip(range(1, 6)))
    deduplicated_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_small_duplicate_set_uses_broadcast_anti_join(spark, capsys):
    materialized_df = materialize(
        documents(
            spark, [(doc_id, generate_text(doc_id % 5, 20)) for doc_id in range(60)]
        )
    )
    deduplicated_df = drop_near_duplicates(materialized_df)
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == list(zip(range(5)))
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.search("BroadcastHashJoin.*LeftAnti", plan) and "ArrowEvalPython" not in plan
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
