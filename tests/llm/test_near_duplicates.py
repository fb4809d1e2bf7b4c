"""Test near-duplicate clusters against connected components from an all-pairs comparison."""

from itertools import combinations
from statistics import fmean

import pyarrow as pa
import pytest

from starmart.llm import minhash, near_duplicates, queries
from starmart.llm.near_duplicates import Similarity
from tests.llm import corpus
from tests.llm.corpus import mutate_text, prose
from tests.oracle import assert_same_rows


def brute_force_clusters(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = corpus.split_lowercase_words(text)
        starts = range(max(1, len(words) - shingle_size + 1) if words else 0)
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
    clusters = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if index in merged else cluster
                for index, cluster in enumerate(clusters)
            ]
    expected = []
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, clusters):
        canonical_id = min({rows[index][0] for index in members} - {None}, default=None)
        expected.append((doc_id, len(shingles), canonical_id, doc_id == canonical_id))
    return expected


def test_query_matches_brute_force_components(spark, corpus_dir, records):
    expected = brute_force_clusters(
        [(record["doc_id"], record["text"]) for record in records], 2
    )
    assert_same_rows(queries.near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(("block_shingles", "is_huge"), [(400, False), (3000, True)])
def test_resolves_chains_and_sparse_clusters_across_blocks(
    spark, request, block_shingles, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    unique_words = [f"w{n}" for n in range(600)]
    chain = [" ".join(unique_words[start : start + 100]) for start in range(0, 400, 9)]
    variants = [mutate_text(prose(1), 1 + seed % 4, seed) for seed in range(120)]
    # With 90 shingles each, the Jaccard similarities to the first text are 80/100 and 79/101.
    borderline = [
        " ".join(f"b{n}" for n in range(start, start + 94)) for start in (0, 10, -11)
    ]
    texts = [*variants[::2], *chain[::-1], *borderline, *variants[1::2]]
    texts += [*variants[:5], "a b", "A  b", "a"]
    similarity = Similarity(block_shingles=block_shingles)
    clusters_df = near_duplicates.near_duplicate_classes(
        corpus.documents(spark, texts), similarity
    )
    assert_same_rows(clusters_df, brute_force_clusters(list(enumerate(texts)), 5))


def test_keeps_exactly_one_row_per_cluster(spark):
    texts = [prose(1), mutate_text(prose(1), 1, 0), prose(2), None, ""]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, texts))
    deduplicated_df = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert_same_rows(deduplicated_df, docs.filter("doc_id != 1"))


def test_tensoring_needs_far_fewer_hashes_than_independent_tables():
    banding = Similarity().banding
    num_hashes = banding.halves * banding.hashes_per_half
    assert banding.miss_rate(0.8) <= 1e-4
    assert 20 * num_hashes < banding.tables * 2 * banding.hashes_per_half


def test_half_key_collision_rate_matches_theory():
    texts = [
        " ".join(f"{pair}x{n}" for n in range(start, start + 45))
        for pair in range(2000)
        for start in (0, 5)
    ]
    keys = Similarity().banding.half_keys(minhash.shingle_sets(pa.array(texts), 1))
    collisions = [(left == right).sum() for left, right in zip(keys[::2], keys[1::2])]
    assert fmean(collisions) / len(keys[0]) == pytest.approx(0.8**4, abs=0.01)
    assert sum(count < 2 for count in collisions) <= 1
