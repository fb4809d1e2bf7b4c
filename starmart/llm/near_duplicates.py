"""Cluster near-duplicate documents using MinHash LSH and exact Jaccard verification.

No step materializes all pairs in a bucket or drops a candidate:

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes are bucketed by their tensored LSH keys.
3. Each node is compared with one anchor, the most central node in its buckets. This resolves a
   group of copies of any size with one comparison per member.
4. Buckets that are not yet connected are resolved exactly. Their nodes are partitioned into blocks
   of bounded size. Each task compares a pair of blocks (a tile) and returns only the edges that
   merge clusters.
5. The clusters are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.columns import pack, unpack
from starmart.llm.minhash import TensoredBanding, shingle_sets
from starmart.llm.texts import with_text_columns
from starmart.operators.graphs import connected_components
from starmart.operators.ordering import with_global_running_total, with_row_number
from starmart.operators.skew import skew_aware_lookup
from starmart.sources.scratch import materialize

# Fixed overhead added to each node's shingle count, which also bounds the nodes per block.
_NODE_WEIGHT = 128


@dataclass(frozen=True)
class Similarity:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``percent``.

    ``miss_rate`` bounds the MinHash false negative rate at the threshold; the rate is far lower for
    more similar pairs. ``block_shingles`` bounds per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-4
    hashes_per_half: int = 4
    block_shingles: int = 2**18

    @property
    def banding(self) -> TensoredBanding:
        """The LSH banding configuration that satisfies ``miss_rate``."""
        return TensoredBanding.for_threshold(
            self.percent / 100, self.miss_rate, self.hashes_per_half
        )

    def links(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts columns or NumPy arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Null or blank texts never match. Rows with duplicate ids are matched by text like any other
    rows. Null ids sort last. Only the id and text columns are read. Empty input produces empty
    output.
    """
    row_id = col("address.id")
    representative_id = col("leader.id")
    return _with_representatives(docs, similarity, doc_id, text).select(
        row_id.alias("doc_id"),
        "n_shingles",
        representative_id.alias("component_id"),
        row_id.eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, even if its smallest id repeats. Columns are unchanged."""
    clusters = _with_representatives(docs, similarity, doc_id, text)
    representatives = clusters.select(col("leader").alias("address")).distinct()
    # Duplicates are collapsed map-side before the only shuffle of the texts, which the join reuses.
    deduplicated = pack(docs, address=_row_key(docs, doc_id, text)).dropDuplicates(
        ["address"]
    )
    return unpack(deduplicated.join(representatives, "address"), {})


def _row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Build a key that identifies and orders rows by id (nulls last), then by text hash."""
    # Match the type of the materialized key, since a cast in the join would cause another shuffle.
    key_type = f"struct<lacks_id:boolean,id:{docs.schema[doc_id].dataType.simpleString()},hash:bigint>"
    return struct(col(doc_id).isNull(), doc_id, xxhash64(text)).cast(key_type)


def _with_representatives(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str
) -> DataFrame:
    """Return each row's key (``address``), ``n_shingles`` and smallest cluster key (``leader``)."""
    texts = docs.select(
        _row_key(docs, doc_id, text).alias("address"), col(text).alias("text")
    )
    signatures = materialize(_signatures(texts, similarity))
    distinct_sets = materialize(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("address").alias("address"), first("halves").alias("halves"))
        .withColumn("set", monotonically_increasing_id())
    )
    nodes = _candidate_nodes(distinct_sets)
    components = connected_components(_verify_candidate_links(nodes, texts, similarity))

    members = materialize(
        nodes.join(components, "node", "left").select(
            "set", "address", coalesce("component", "node").alias("component")
        )
    )
    min_keys = members.groupBy("component").agg(F.min("address").alias("leader"))
    clustered = skew_aware_lookup(members, min_keys, ["component"]).select(
        "set", "leader"
    )
    representatives = distinct_sets.join(clustered, "set", "left").select(
        "fingerprint", coalesce("leader", "address").alias("leader")
    )
    return skew_aware_lookup(
        signatures, materialize(representatives), ["fingerprint"], "left"
    ).select("address", "n_shingles", coalesce("leader", "address").alias("leader"))


def _signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    banding = similarity.banding

    def compute_signatures(batch: pa.Array) -> dict:
        hash_sets = shingle_sets(batch, similarity.shingle_words)
        return {
            "n_shingles": [len(hashes) for hashes in hash_sets],
            "fingerprint": [xxhash.xxh3_128_digest(hashes) for hashes in hash_sets],
            "halves": banding.half_keys(hash_sets),
        }

    schema = "n_shingles long, fingerprint binary, halves array<long>"
    return with_text_columns(texts, "text", compute_signatures, schema).drop("text")


def _candidate_nodes(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that may share a bucket, along with the half keys they share with others.

    ``node`` ids are assigned in descending order of total half key frequency. In a group of edited
    copies the original ranks first, and it makes the best anchor.
    """
    half_keys = distinct_sets.select("set", explode("halves").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter(col("count") > 1)
    )
    candidates = (
        skew_aware_lookup(half_keys, shared_keys, ["half"])
        .groupBy("set")
        .agg(
            sort_array(collect_list("half")).alias("shared"),
            F.sum("count").alias("company"),
        )
        .filter(F.size("shared") >= 2)
        .join(distinct_sets.select("set", "address", "halves"), "set")
    )
    return with_row_number(
        materialize(candidates), [desc("company"), "address"], "node"
    )


def _table_keys(nodes: DataFrame, *columns: str) -> DataFrame:
    """Explode each node into one bucket ``key`` per pair of its shared half keys."""
    remaining_halves = F.slice("shared", col("place") + 2, F.size("shared"))
    return (
        nodes.select(*columns, "shared", posexplode("shared").alias("place", "first"))
        .select(*columns, "first", explode(remaining_halves).alias("second"))
        .select(*columns, xxhash64("first", "second").alias("key"))
    )


def _verify_candidate_links(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough verified edges to connect every pair of similar nodes that share a bucket."""
    keys = _table_keys(nodes, "node")
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("anchor"), count("*").alias("size")
    )
    anchors = (
        skew_aware_lookup(keys, materialize(buckets.filter(col("size") > 1)), ["key"])
        .groupBy("node")
        .agg(F.min("anchor").alias("anchor"))
    )
    anchored = materialize(nodes.drop("set", "company").join(anchors, "node"))
    shingled = materialize(_recompute_shingles(anchored, texts, similarity))

    anchor_sets = shingled.select(
        col("node").alias("anchor"), col("shingles").alias("others")
    )
    pairs = skew_aware_lookup(
        shingled.filter(col("node") != col("anchor")), anchor_sets, ["anchor"]
    )
    set_columns = (array_intersect("shingles", "others"), "shingles", "others")
    is_match = similarity.links(
        *(F.size(column).cast("long") for column in set_columns)
    )
    anchor_edges = materialize(
        pairs.filter(is_match).selectExpr("node", "anchor AS label")
    )

    labelled = (
        anchored.join(shingled.select("node", "weight"), "node")
        .join(anchor_edges, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    # Order by anchor so that most buckets fall within a single block.
    cumulative = with_global_running_total(
        labelled, ["anchor", "label", "node"], col("weight"), "filled"
    )
    # Give each node a unique bitset position, so up to 64 nodes can be packed into one long.
    bit_index = floor(col("filled") / _NODE_WEIGHT)
    position_columns = {
        "block": floor(col("filled") / similarity.block_shingles),
        "word": _bitset_word_index(bit_index),
        "bit": _bit_mask(bit_index),
    }
    block_nodes = materialize(
        cumulative.withColumns(position_columns).select(
            "node", "label", "shared", "halves", *position_columns
        )
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_tile_links(tile, similarity)), np.int64).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "label": edges[:, 1]})

    members = _tile_members(block_nodes).join(
        shingled.select("node", "shingles"), "node"
    )
    tiles = members.groupBy("low_block", "high_block")
    return anchor_edges.union(
        materialize(tiles.applyInArrow(find_edges, "node long, label long"))
    )


def _recompute_shingles(
    anchored: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute ``shingles`` from the source texts for nodes that share a bucket."""

    def compute_shingles(batch: pa.Array) -> dict:
        hash_sets = shingle_sets(batch, similarity.shingle_words)
        return {
            "shingles": [hashes.view(np.int64) for hashes in hash_sets],
            "weight": [len(hashes) + _NODE_WEIGHT for hashes in hash_sets],
        }

    node_keys = anchored.select("address", "node", "anchor")
    node_texts = texts.dropDuplicates(["address"]).join(node_keys, "address")
    shingled = with_text_columns(
        node_texts, "text", compute_shingles, "shingles array<long>, weight long"
    )
    return shingled.drop("address", "text")


def _tile_members(block_nodes: DataFrame) -> DataFrame:
    """Assign each node to every block pair where it may have a candidate with a different label."""
    spans = materialize(
        _table_keys(block_nodes, "label", "block", "word", "bit")
        .groupBy("key", "block", "word")
        .agg(
            bit_or("bit").alias("bits"),
            F.min("label").alias("low"),
            F.max("label").alias("top"),
        )
    )
    unresolved_buckets = materialize(
        spans.groupBy("key")
        .agg(F.min("low").alias("lead"), F.max("top").alias("last"))
        .filter(col("lead") != col("last"))
    )
    spans = materialize(skew_aware_lookup(spans, unresolved_buckets, ["key"]))

    def join_partner_blocks(left: DataFrame, right: DataFrame) -> DataFrame:
        partners = right.groupBy(
            "key", _bitset_word_index(col("block")).alias("partner_word")
        ).agg(bit_or(_bit_mask(col("block"))).alias("partner_bits"))
        return left.join(partners, "key")

    # Nodes with the bucket's minimum label are already connected, so skip comparisons among them.
    mixed_spans = spans.filter("top != lead")
    uniform_spans = spans.filter("top = lead")
    partner_blocks = F.filter(
        sequence(col("partner_word") * 64, col("partner_word") * 64 + 63),
        lambda block: col("partner_bits").bitwiseAND(_bit_mask(block)) != 0,
    )
    return (
        join_partner_blocks(uniform_spans, mixed_spans)
        .union(join_partner_blocks(mixed_spans, spans))
        # A cluster's many buckets produce the same block pairs, so deduplicate before exploding.
        .groupBy("block", "word", "partner_word", "partner_bits")
        .agg(bit_or("bits").alias("bits"))
        .withColumn("partner", explode(partner_blocks))
        .groupBy(
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            "word",
        )
        .agg(bit_or("bits").alias("bits"))
        .join(block_nodes, "word")
        .filter(col("bits").bitwiseAND(col("bit")) != 0)
        .select("low_block", "high_block", "node", "label", "block", "halves")
    )


def _bitset_word_index(bit_index: Column) -> Column:
    """Return the index of the 64-bit bitset word that contains ``bit_index``."""
    return shiftright(bit_index, 6)


def _bit_mask(bit_index: Column) -> Column:
    """Return the mask for ``bit_index`` within its 64-bit word."""
    return call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))


def _tile_links(tile: pa.Table, similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Compare candidates within one block or across two, and yield the label pairs to merge."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    labels = tile["label"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    half_keys = pc.list_flatten(tile["halves"]).to_numpy().reshape(len(tile), -1)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    vocabulary, codes = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    second_block_start = np.searchsorted(blocks, blocks[-1])
    for i in range(second_block_start or len(tile)):
        start = max(i + 1, second_block_start)
        may_match = similarity.links(
            np.minimum(sizes[i], sizes[start:]), sizes[i], sizes[start:]
        )
        candidates = start + np.flatnonzero(may_match & (labels[start:] != labels[i]))
        candidates = candidates[
            (half_keys[candidates] == half_keys[i]).sum(axis=1) >= 2
        ]
        if not len(candidates):
            continue
        in_current_set = np.zeros(len(vocabulary), bool)
        in_current_set[encoded_sets[i]] = True
        is_shared = in_current_set[
            np.concatenate([encoded_sets[j] for j in candidates.tolist()])
        ]
        overlaps = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[candidates[similarity.links(overlaps, sizes[i], sizes[candidates])]]
        )
        yield from ((label, labels[i]) for label in matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[i]
