import random
import re
from itertools import combinations

import pytest
import xxhash

from costloom.llm.queries import simhash_groups
from costloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
)
from tests.support import rows_of


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    )


def generate_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts that each differ from the previous text by one word."""
    rng = random.Random(seed)
    words = generate_text(seed, 400).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


def test_groups_match_brute_force_on_edge_cases_and_chains(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        *generate_near_duplicate_chain(1, 30),
        *generate_near_duplicate_chain(2, 30),
        *EDGE_CASE_TEXTS[:5],
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert rows_of(find_near_duplicate_groups(make_documents(spark, texts))) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_groups_match_brute_force_on_sample_documents(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    assert rows_of(simhash_groups(spark, sample_dir)) == brute_force_clusters(texts)


@pytest.mark.parametrize(
    ("n_prints", "radius"), [(1, 3), (10**5, 3), (10**11, 3), (10**5, 6), (1, 0)]
)
def test_tiling_preserves_connected_components_for_any_corpus_size(
    spark, n_prints, radius
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1}
    for _ in range(700):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(
                range(64), rng.randint(max(radius - 1, 1), radius + 1)
            )
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    df = spark.createDataFrame(
        [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            df, n_prints, radius, tile_rows=8
        ).collect()
    ]
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    fingerprints = [(1 << a | 1 << b,) for a, b in combinations(range(40), 2)]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(fingerprints, "fingerprint long"),
        len(fingerprints),
        radius=4,
        tile_rows=100,
    )
    assert len(fingerprints) - 1 <= edges.count() < 10 * len(fingerprints)


@pytest.mark.parametrize("broadcasts", ["spark", "without_broadcast"])
def test_dedup_keeps_one_row_per_group_with_null_and_duplicate_ids(
    request, spark, broadcasts
):
    request.getfixturevalue(broadcasts)
    a, b, c, d, e = (generate_text(seed, 50) for seed in range(5))
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
        (3, e),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in ("key", "row", "fingerprint", "leads", "_salt")
        ),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema.names == docs.columns and {
        row.row for row in deduplicated.collect()
    } == {"row"}
    expected = [(None, d), (2, a.upper()), (3, e), *sorted([(7, b), (7, c)]), (8, None)]
    assert rows_of(deduplicated, "doc_id", "text") == expected
    components = rows_of(find_near_duplicate_groups(docs), "doc_id", "component_id")
    assert components == [(None, None)] * 2 + [(None, 2), (2, 2), (3, 3), (5, 2)] + [
        (7, 7)
    ] * 3 + [(8, 8), (9, 8)]


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_dedup_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in ("a", "b", None, "c")]
    schema = "doc_id long, text string, by string"
    forward_result, reversed_result = (
        rows_of(drop_near_duplicates(spark.createDataFrame(rows[::step], schema)))
        for step in (1, -1)
    )
    assert forward_result == reversed_result and len(forward_result) == 1
