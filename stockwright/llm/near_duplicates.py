"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Compute a SuperMinHash signature per text. Texts with identical sets collapse into one graph node.
2. Split signatures into LSH bands. Nodes that match on a band share a bucket.
3. Verify each node against the most central node of each of its buckets, using the full sets.
4. Find the connected components of the verified edges with union-find.
5. A bucket is resolved unless its non-centre nodes still span several components. Nodes of unresolved
   buckets are partitioned into blocks of bounded size, and an exact prefix filter (Xiao et al., 2008)
   selects the blocks each node must be compared with.
6. For each block pair, compute all intersection sizes with a matrix product. Only edges that merge two
   components are verified and emitted by the task.

No bucket is capped or expanded into all its pairs. A bucket with many near-duplicates is resolved in
step 4. A bucket inflated by shared boilerplate is pruned in step 5, where frequent shingles sort last
and generate no candidates. For templated documents whose pairwise similarities are all close to the
threshold, each text is shuffled once per block rather than once per candidate pair.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stockwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    records,
)
from stockwright.llm.batches import with_kernel_columns, flat_map, sanitize_utf8
from stockwright.llm.components import connected_components
from stockwright.llm.documents import ROW_KEY, wrap_rows, unwrap_rows, with_row_key
from stockwright.llm.shingle_sets import (
    meets_jaccard_threshold,
    shingle_sets,
    find_spanning_edges,
    word_shingles,
)
from stockwright.llm.superminhash import compute_band_keys, compute_signatures
from stockwright.llm.words import SHINGLE_WORDS
from stockwright.llm.workspace import Workspace, filter_by_keys, workspace
from stockwright.operators.joins import lookup_join

SIMILARITY_THRESHOLD_PERCENT = 75
LSH_BANDS = 40
ROWS_PER_BAND = 5
BLOCK_NODES = 1000
BLOCK_SHINGLES = 300_000

_EDGE_SCHEMA = "left BIGINT, right BIGINT"
_MEMBERS_PER_SALT = 1000
_SLICE_BYTES = 1 << 19


def _compute_sketches(
    width: int, bands: int, band_slots: int, texts: pa.Array
) -> pa.StructArray:
    sets = shingle_sets(width, texts)
    sizes = np.fromiter(map(len, sets), np.int64)
    keys = compute_band_keys(
        compute_signatures(
            np.concatenate(sets), lengths_to_offsets(sizes), bands * band_slots
        ),
        bands,
    )
    return records(
        n_shingles=sizes,
        digest=pa.array(map(xxh3_128_digest, sets), pa.binary()),
        buckets=pa.FixedSizeListArray.from_arrays(keys.ravel(), bands),
    )


def _explode_shingles(
    width: int, texts: pa.Array, nodes: pa.Array, components: pa.Array
) -> pa.StructArray:
    sets = shingle_sets(width, texts)
    sizes = np.fromiter(map(len, sets), np.int64)
    row_idx = offsets_to_parent_indices(lengths_to_offsets(sizes))
    shingles = np.concatenate(sets).view(np.int64)
    return records(
        shingle=shingles,
        node=nodes.take(row_idx),
        component=components.take(row_idx),
        size=sizes[row_idx],
    )


def _verify_candidate_pairs(
    width: int, percent: int, both_texts, splits, lefts, rights
) -> pa.StructArray:
    """Return pairs that meet the Jaccard threshold. Caching builds a centre's set only once per slice."""
    get_shingles = cache(partial(word_shingles, width))
    pairs = zip(both_texts.cast(pa.binary()).to_pylist(), splits.to_pylist())
    is_similar = (
        meets_jaccard_threshold(
            percent, get_shingles(text[:split]), get_shingles(text[split:])
        )
        for text, split in pairs
    )
    return records(left=lefts, right=rights).filter(pa.array(is_similar, pa.bool_()))


def _find_block_edges(width: int, percent: int, meeting: pa.Table) -> pa.Table:
    """Return edges that merge components across blocks ``low`` and ``high``, which may be the same."""
    block, node, component = (
        meeting[name].to_numpy() for name in ("block", "node", "component")
    )
    side_indices = [
        np.flatnonzero(block == meeting[side][0].as_py()) for side in ("low", "high")
    ]
    edges = []
    if all(map(len, side_indices)):
        edges = list(
            find_spanning_edges(
                width,
                percent,
                meeting["text"].combine_chunks(),
                component,
                *side_indices,
            )
        )
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"left": node[left], "right": node[right]})


class _SimilarityGraphBuilder:
    """Builds the similarity graph over ``nodes``, the distinct non-empty shingle sets of ``texts``.

    Only nodes that share an LSH bucket are considered. A node's ``weight``, the total size of its shared
    buckets, measures its centrality.
    """

    def __init__(
        self,
        work: Workspace,
        texts: DataFrame,
        nodes: DataFrame,
        width: int,
        percent: int,
    ):
        self.work = work
        self.width = width
        self.percent = percent
        node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
        self.members = work.step(
            lookup_join(node_buckets, shared_buckets, ["bucket"], "inner")
        )
        weights = self.members.groupBy("node").agg(F.sum("count").alias("weight"))
        self.weights = work.step(
            nodes.select("node", "n_shingles", *ROW_KEY).join(weights, "node")
        )
        candidate_texts = filter_by_keys(
            texts, self.weights.select(*ROW_KEY)
        ).dropDuplicates(ROW_KEY)
        self.texts = work.step(
            candidate_texts.join(self.weights, ROW_KEY).select("node", "text")
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` with at least one edge."""
        members = self.work.step(lookup_join(self.members, self.weights, ["node"]))
        centres = members.groupBy("bucket").agg(
            F.max_by(
                F.struct("node", "n_shingles"), F.struct("weight", *ROW_KEY)
            ).alias("centre")
        )
        non_centres = lookup_join(members, centres, ["bucket"], "inner").filter(
            "node != centre.node"
        )
        non_centres = self.work.step(
            non_centres.select("bucket", "count", "node", "n_shingles", "centre")
        )
        sizes = "n_shingles, centre.n_shingles"
        size_filtered = non_centres.filter(
            f"100 * least({sizes}) >= {self.percent} * greatest({sizes})"
        )
        edges = self._confirmed(
            size_filtered.selectExpr("node", "centre.node AS centre")
        )
        components = connected_components(edges, self.work)

        labelled = lookup_join(non_centres, components, ["node"])
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        is_mixed = F.min("component") != F.max("component")
        mixed_buckets = (
            labelled.groupBy("bucket")
            .agg(is_mixed.alias("is_mixed"))
            .filter("is_mixed")
        )
        unresolved = self._in_blocks(
            lookup_join(labelled, mixed_buckets, ["bucket"], "left_semi")
        )
        if unresolved.isEmpty():
            return components
        block_edges = self._links_at(self._meetings(self._prefixes(unresolved)))
        return connected_components(edges.union(block_edges), self.work)

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        ordered_cols = F.least(*pairs.columns).alias("left"), F.greatest(
            *pairs.columns
        ).alias("right")
        # Pairs are tiny before the text join and would otherwise be coalesced into too few partitions.
        n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pairs = (
            pairs.select(*ordered_cols)
            .repartition(n_partitions, "left", "right")
            .distinct()
        )
        for side in pairs.columns:
            pairs = lookup_join(
                pairs, self.texts.toDF(side, f"{side}_text"), [side], "inner"
            )
        pairs = pairs.selectExpr(
            "concat(left_text, right_text) AS texts",
            "octet_length(left_text) AS split",
            "left",
            "right",
        )
        verify = partial(_verify_candidate_pairs, self.width, self.percent)
        return self.work.step(flat_map(pairs, verify, _EDGE_SCHEMA, _SLICE_BYTES))

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each distinct node to a ``block``, using its largest bucket as the blocking key."""
        nodes = members.groupBy("node", "component", "n_shingles").agg(
            F.expr("max_by(bucket, struct(count, bucket)) AS home")
        )
        n_blocks_expr = (
            f"greatest(count(*) / {BLOCK_NODES}, sum(n_shingles) / {BLOCK_SHINGLES})"
        )
        block_counts = nodes.groupBy("home").agg(
            F.expr(f"ceil({n_blocks_expr}) AS parts")
        )
        block_expr = "xxhash64(home, pmod(xxhash64(node), parts)) AS block"
        return self.work.step(
            lookup_join(nodes, block_counts, ["home"]).selectExpr(
                "node", "component", block_expr
            )
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each node's prefix shingles, for finding similar nodes in other components.

        Sets are sorted in one global order, rarest shingle first. The overlap of two sets is bounded by
        either suffix starting at their first common shingle, so only shingles with a sufficient suffix
        length (``rest``) can be the first match of a similar pair.
        """
        shingles = self.work.step(
            flat_map(
                self.texts.join(nodes, "node").select("text", "node", "component"),
                partial(_explode_shingles, self.width),
                "shingle BIGINT, node BIGINT, component BIGINT, size BIGINT",
            )
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.expr("count(*) AS frequency"),
            F.expr("min(component) != max(component) AS crosses"),
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("frequency"), "shingle"
        )
        return self.work.step(
            lookup_join(shingles, shingle_stats.filter("crosses"), ["shingle"], "inner")
            .select(
                *shingles.columns,
                F.row_number().over(frequency_window).cast("long").alias("rest"),
            )
            .filter(f"100 * rest >= {self.percent} * size")
            .join(nodes.select("node", "block"), "node")
        )

    def _meetings(self, prefixes: DataFrame) -> DataFrame:
        """Pair each node with every block (``other``) where ``prefixes`` allow a cross-component edge.

        For each shingle, a block is summarized by the maximum suffix length and minimum set size of its
        nodes. Nodes in the shingle's largest component (``is_insider``) only probe blocks with nodes from
        other components. The join key is salted for all nodes, with negative salts for the largest
        component.
        """

        def build_overlap_predicate(overlap: str, size_sum: str) -> str:
            return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size_sum})"

        component_stats = prefixes.groupBy("shingle", "component").agg(
            F.expr("count(*) n"), F.expr("min(size) size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.expr("max_by(component, struct(n, component)) AS largest"),
            F.expr("min(size) AS least_size"),
            F.expr(f"ceil(max(n) / {_MEMBERS_PER_SALT}) AS inner_salts"),
            F.expr(f"ceil((sum(n) - max(n)) / {_MEMBERS_PER_SALT}) AS outer_salts"),
        )
        prefixes = (
            lookup_join(
                prefixes, shingle_stats.filter("outer_salts > 0"), ["shingle"], "inner"
            )
            .filter(build_overlap_predicate("rest", "size + least_size"))
            .withColumn("is_insider", F.expr("component = largest"))
        )
        bounds_expr = """struct(block, max(rest) AS rest, min(size) AS size,
            if(min(component) = max(component), min(component), NULL) AS component) AS answer"""
        explode_salts_expr = "explode(sequence(if(is_insider, 0, -inner_salts), outer_salts - 1)) AS salt"
        block_bounds = (
            prefixes.groupBy(
                "shingle", "block", "is_insider", "inner_salts", "outer_salts"
            )
            .agg(F.expr(bounds_expr))
            .selectExpr("shingle", explode_salts_expr, "answer")
        )
        salt_expr = "if(is_insider, -1 - pmod(hash(node), inner_salts), pmod(hash(node), outer_salts))"
        return (
            prefixes.withColumn("salt", F.expr(salt_expr))
            .join(block_bounds, ["shingle", "salt"])
            .filter("component IS DISTINCT FROM answer.component")
            .filter(
                build_overlap_predicate(
                    "least(rest, answer.rest)", "size + answer.size"
                )
            )
            .selectExpr("node", "component", "block", "answer.block AS other")
            .distinct()
        )

    def _links_at(self, candidates: DataFrame) -> DataFrame:
        """Shuffle the texts of each candidate block pair to one task and find the edges between them."""
        find_edges = partial(_find_block_edges, self.width, self.percent)
        candidate_texts = lookup_join(
            candidates, self.texts, ["node"], "inner"
        ).withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        edges = candidate_texts.groupBy("low", "high").applyInArrow(
            lambda meeting: find_edges(meeting), _EDGE_SCHEMA
        )
        return self.work.step(edges)


def _assign_duplicate_groups(
    docs: DataFrame,
    work: Workspace,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    bands: int = LSH_BANDS,
    band_slots: int = ROWS_PER_BAND,
) -> DataFrame:
    """Return each row's doc_id, row key, n_shingles and group representative (``first``, null if none)."""
    texts = with_row_key(docs.select("doc_id", "text"), "text").withColumn(
        "text", sanitize_utf8()
    )
    sketch_kernel = partial(_compute_sketches, shingle_words, bands, band_slots)
    schema = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    sketches = with_kernel_columns(
        texts, [F.col("text")], lambda: sketch_kernel, schema, _SLICE_BYTES
    ).drop("text")
    sketches = work.step(sketches.withColumn("node", F.monotonically_increasing_id()))

    sort_keys = [F.isnull("doc_id").alias("lacks_id"), *ROW_KEY, "doc_id"]
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        F.min(F.struct(*sort_keys, "node", "n_shingles", "buckets")).alias("first")
    )
    nodes = work.step(nodes.select("digest", "first.*"))

    components = _SimilarityGraphBuilder(
        work, texts, nodes, shingle_words, percent
    ).components()
    nodes = nodes.join(components, "node", "left").select(
        "digest",
        F.coalesce("component", "node").alias("component"),
        F.struct(*sort_keys).alias("own"),
    )
    representatives = nodes.groupBy("component").agg(F.min("own").alias("first"))
    groups = lookup_join(nodes, representatives, ["component"], "inner").select(
        "digest", "first"
    )
    return lookup_join(sketches, groups, ["digest"]).select(
        "doc_id", *ROW_KEY, "n_shingles", "first"
    )


def group_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Group near-duplicates, returning doc_id, n_shingles, component_id and kept for each input row.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set holds its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two documents
    share an edge if their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true when it equals the row's own id.

    Every edge is verified exactly. With ``bands=40`` and ``band_slots=5``, LSH misses about 2 in 100,000
    pairs at 75 percent similarity, and 1 in 8 million at 80 percent.

    Null texts and texts without words have an empty set and no edges. Texts are never truncated. Each
    row gets a result for its own text, even if its id is duplicated. Rows with a null id are grouped but
    never ``kept``, and a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession, "near-duplicates") as work:
        assignments = _assign_duplicate_groups(docs, work, **settings).selectExpr(
            "doc_id", "n_shingles", "coalesce(first.doc_id, doc_id) AS component_id"
        )
        return work.result(
            assignments.selectExpr(
                "*", "coalesce(doc_id = component_id, false) AS kept"
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`group_near_duplicates` group, preserving all columns.

    A single copy of the row with the smallest id is kept, with null ids sorting last. Rows without
    words belong to no group and are all kept.
    """
    with workspace(docs.sparkSession, "near-duplicates") as work:
        assignments = _assign_duplicate_groups(docs, work, **settings).filter(
            "first IS NOT NULL"
        )
        is_first = F.expr("id = first.id AND row_hash = first.row_hash").alias(
            "is_first"
        )
        key_counts = assignments.groupBy(*ROW_KEY, is_first).count()
        duplicate_keys = work.result(key_counts.filter("count > 1 OR NOT is_first"))
    keyed_docs = with_row_key(wrap_rows(docs, "doc_id", "text"), "text").select(
        *ROW_KEY, "original"
    )
    deduplicated = filter_by_keys(
        keyed_docs, duplicate_keys.select(*ROW_KEY), "left_anti"
    )
    representative_keys = duplicate_keys.filter("is_first").select(*ROW_KEY)
    if not representative_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            filter_by_keys(keyed_docs, representative_keys).dropDuplicates(ROW_KEY)
        )
    return unwrap_rows(deduplicated)
