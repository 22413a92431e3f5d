"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

A corpus does not fit in a single R-tree, so Spark first assigns the distinct texts to cells
(candidate buckets) such that any two similar texts share one. Each cell is split into tiles of
bounded size, a ``CountTree`` finds the links in each tile, and connected components merge them.
Tasks only emit links that connect separate components, so a group of n duplicates never produces
O(n^2) pairs. Every join on a key shared by such a group (digest, shingle, cell or label) is salted
according to the key's frequency.

Size filters are applied before any text is shuffled. A text is *indexed* in the cells of its rarest
shingles and only *probes* the cells of the next rarest. Two texts that both probe a cell need not be
compared there, so pages that only share a template cost no more than unrelated ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.llm.blocks import (
    ROW_BYTES,
    TextBlock,
    build_byte_mask,
    mark_run_starts,
    lengths_to_offsets,
    owners,
    batch_key_groups,
    expand_ranges,
    splitmix64,
    split_batches_by_bytes,
    hash_word_windows,
)
from holdfast.llm.corpus import (
    WHITESPACE_WORD_PATTERN,
    materialize_for_join,
    keep_first_per_group,
    select_keyed_bytes,
    doc_id_sort_key,
    stored,
    materialize_result,
)
from holdfast.llm.count_tree import CountTree, IdSets
from holdfast.operators.graph import connected_components
from holdfast.operators.skew import JoinKeyDistribution, grid_join

TILE_BYTES = 2**20

# How far the prefilter samples beyond the minimum prefix length, as a fraction of the set size.
_PREFILTER_MARGIN = Fraction(1, 12)

_WORD_BYTES = build_byte_mask(WHITESPACE_WORD_PATTERN)

# Whether a member can match any text in a group, given the group's minimum size and maximum partner size (room).
_SIZE_FILTER = "room >= least_size AND size <= most_room"

# Bit flags for members of a split cell. A pair is only compared if its combined flags have both bits set.
_INDEXED, _UNREACHED = 1, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked when the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
        block = TextBlock(texts, lower=True)
        words = block.runs(_WORD_BYTES)
        hashes, remaining_words = hash_word_windows(
            block.hashes(words), words.counts, self.shingle_words
        )
        text_indices = owners(words.counts)
        is_complete = (
            remaining_words
            >= np.minimum(words.counts, self.shingle_words)[text_indices]
        )
        hashes = splitmix64(hashes[is_complete])
        text_indices = text_indices[is_complete]
        for text_hashes in np.split(
            hashes, np.flatnonzero(mark_run_starts(text_indices))
        ):
            text_hashes.sort()
        is_distinct = mark_run_starts(hashes) | mark_run_starts(text_indices)
        return hashes[is_distinct], np.bincount(
            text_indices[is_distinct], minlength=len(texts)
        )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _sample_shingles(
    texts: DataFrame, similarity: SimilarityConfig, whole: bool
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, a shingle ``sample`` and the minimum sample overlap ``needed``.

    The sample is the full set if ``whole`` is true, otherwise its lowest hashes. The k lowest common
    hashes of two similar sets fall within their first size - overlap + k elements. A sample that
    extends k past the number of shingles a similar text may lack therefore shares at least k hashes
    with that text's sample, where k is determined by the smaller set.
    """

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            hashes, sizes = similarity.shingle_sets(batch["text"].to_pylist())
            sample_sizes = sizes
            min_overlap = _ceil_fraction(sizes, similarity.fraction)
            if not whole:
                sample_sizes = np.minimum(
                    sizes,
                    sizes - min_overlap + _ceil_fraction(sizes, _PREFILTER_MARGIN),
                )
                min_overlap = _ceil_fraction(min_overlap, _PREFILTER_MARGIN)
            sampled_hashes = hashes[
                expand_ranges(lengths_to_offsets(sizes)[:-1], sample_sizes)
            ].view(np.int64)
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(sizes))
                .append_column("needed", pa.array(min_overlap))
                .append_column(
                    "sample",
                    pa.ListArray.from_arrays(
                        lengths_to_offsets(sample_sizes), sampled_hashes
                    ),
                )
            )

    passthrough_schema = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        sample_batches,
        f"{passthrough_schema}, n_shingles long, needed long, sample array<long>",
    )


def _find_shared_shingles(samples: DataFrame) -> DataFrame:
    """Return postings for shingles in multiple samples, with their document frequency and lowest ``text_no``."""
    postings = samples.select("text_no", F.explode_outer("sample").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("text_no").alias("cell")
    )
    shared_shingles = stored(shingle_stats.filter("holders > 1"))
    distribution = JoinKeyDistribution.of(shared_shingles, "shingle", "holders")
    return distribution.join(
        postings, shared_shingles, "shingle", spread_by="text_no"
    ).drop("shingle")


def _prefilter_texts(samples: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    """Return ``text_no``, ``copies`` and ``text`` for texts with enough shared shingles to be match candidates.

    Each text is read from its first document, which avoids shuffling all its duplicates to one task.
    """
    shared_counts = _find_shared_shingles(samples).groupBy("text_no").count()
    candidates = (
        samples.join(shared_counts, "text_no")
        .filter("count >= needed")
        .select("first.doc_key", "text_no", "copies")
    )
    candidate_docs = keyed_docs.join(materialize_for_join(candidates), "doc_key")
    return candidate_docs.groupBy("text_no", "copies").agg(
        F.first("text").alias("text")
    )


def _assign_cells(
    texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Assign each text to the cells of its rarest shingles, so that similar texts share at least one cell.

    A shingle's cell id is the lowest ``text_no`` containing it, so shingles shared by the same texts
    map to one cell. Passages common to many texts rank last and only produce an assignment when
    they make up nearly all of a text.

    Two texts whose rarest common shingle maps to a cell share no rarer shingle. This bounds their
    overlap, and hence a member's maximum partner size in that cell (``room``). A member is indexed if
    ``room >= size``, which holds within the prefix for an overlap of 2t / (1 + t); the others only probe.
    """
    numerator, denominator = similarity.fraction.as_integer_ratio()
    weight = F.least(F.length("text") + ROW_BYTES, F.lit(tile_bytes // 4 + 1))
    shingle_sets = stored(
        _sample_shingles(texts.withColumn("weight", weight), similarity, whole=True)
    )
    text_window = Window.partitionBy("text_no")
    return (
        _find_shared_shingles(shingle_sets)
        .groupBy("text_no", "holders", "cell")
        .count()
        .withColumn(
            "as_common",
            F.sum("count").over(text_window.orderBy(F.desc("holders"), "cell")),
        )
        .withColumn(
            "all_holders",
            F.sum(F.col("count").cast("double") * F.col("holders")).over(text_window),
        )
        .join(shingle_sets.drop("sample"), "text_no")
        .filter("as_common >= needed")
        .withColumns(
            {
                "size": F.col("n_shingles"),
                "typical": F.col("all_holders") / F.col("n_shingles"),
            }
        )
        .groupBy("text_no", "cell", "weight", "size", "typical")
        .agg(
            F.expr(
                f"max(as_common) * {numerator + denominator} DIV {numerator} - size AS room"
            )
        )
    )


def _hash_part_id(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("text_no"), n_parts)


def _replicate_to_tiles(members: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each member to one ``tile`` per pairing of its ``part`` with the first ``n_partners`` parts."""
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_partners - 1))
    )
    return paired.withColumn(
        "tile",
        F.xxhash64("cell", F.least("part", "partner"), F.greatest("part", "partner")),
    )


def _dealt(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to tiles and partition by tile. The join is salted because a bridge is in every tile of its cell."""
    tiles = stored(tiles)
    distribution = JoinKeyDistribution.of(
        tiles.groupBy("text_no").count(), "text_no", "count"
    )
    return (
        distribution.join(tiles, texts, "text_no", spread_by="tile")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _build_intra_part_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per cell part, replicating the cell's representative text (``bridge``) to connect the parts."""
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    part_ids = F.when(F.col("text_no") == F.col("bridge"), all_parts).otherwise(
        F.array(_hash_part_id(F.col("parts")))
    )
    assignments = members.withColumn("part", F.explode(part_ids))
    return assignments.select(
        "text_no",
        F.col("text_no").alias("label"),
        F.xxhash64("cell", "part").alias("tile"),
    )


def _pack_parts_by_size(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Pack each (``cell``, ``flags``) group into parts in size order, to keep each part's size bounds tight."""
    members = stored(members.withColumn("shelf", F.struct("cell", "flags", "size")))
    size_groups = members.groupBy("shelf").agg(
        F.count("*").alias("texts"), F.sum("weight").alias("load")
    )
    cumulative_bytes = F.sum("load").over(
        Window.partitionBy("shelf.cell", "shelf.flags").orderBy("shelf.size")
    )
    size_groups = stored(
        size_groups.withColumn("before", cumulative_bytes - F.col("load"))
    )
    with_offsets = JoinKeyDistribution.of(size_groups, "shelf", "texts").join(
        members, size_groups.drop("texts"), "shelf", spread_by="text_no"
    )
    part_id = F.xxhash64(
        "cell",
        "flags",
        F.floor((F.col("before") + _hash_part_id(F.col("load"))) / tile_bytes),
    )
    return stored(
        with_offsets.select(
            "text_no", "label", "cell", "flags", "size", "room", part_id.alias("part")
        )
    )


def _build_cross_part_tiles(
    members: DataFrame, cells: DataFrame, components: DataFrame, tile_bytes: int
) -> DataFrame:
    """Pair a split cell's texts outside the bridge's component with the parts that pass the size filter."""
    cell_members = _join_members_to_cells(
        members, stored(_with_component_label(cells, components, "bridge", "reached"))
    )
    flags_expr = f"if(room >= size, {_INDEXED}, 0) + if(label != reached, {_UNREACHED}, 0) AS flags"
    labelled = _with_component_label(cell_members, components, "text_no", "label")
    flagged = labelled.selectExpr(
        "text_no", "label", "cell", "weight", "size", "room", flags_expr
    )
    assignments = _pack_parts_by_size(flagged, tile_bytes)
    bounds = [F.min("size").alias("least_size"), F.max("room").alias("most_room")]
    only_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "only_label"
    )
    part_bounds = stored(
        assignments.groupBy("cell", "flags", "part").agg(*bounds, only_label)
    )

    all_flags = _INDEXED | _UNREACHED
    partner_flags_expr = f"explode(filter(sequence(0, {all_flags}), other -> (flags | other) = {all_flags})) AS flags"
    probes = part_bounds.selectExpr(
        "cell", partner_flags_expr, "part", "least_size AS size", "most_room AS room"
    )
    part_pairs = grid_join(
        probes, part_bounds.withColumnRenamed("part", "partner"), ["cell", "flags"]
    ).filter(_SIZE_FILTER)
    part_pairs = stored(
        part_pairs.select("part", "partner", "least_size", "most_room", "only_label")
    )
    candidates = grid_join(
        assignments.drop("cell", "flags"), part_pairs, ["part"]
    ).filter(_SIZE_FILTER)
    tile_id = F.xxhash64(F.least("part", "partner"), F.greatest("part", "partner"))
    return candidates.filter("NOT (label <=> only_label)").select(
        "text_no", "label", tile_id.alias("tile")
    )


def _find_tile_components(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Run the similarity join within each tile and return the connected components of the linked labels."""

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_key_groups(batches, "tile", tile_bytes):
            tokens, sizes = similarity.shingle_sets([row["text"] for row in rows])
            tile_ids, labels = np.array([(row["tile"], row["label"]) for row in rows]).T
            min_labels = CountTree(
                tokens, sizes, tile_ids, similarity.fraction
            ).connect(labels)
            yield pa.record_batch(
                {
                    "source": labels[labels != min_labels],
                    "target": min_labels[labels != min_labels],
                }
            )

    return stored(
        connected_components(
            _dealt(tiles, texts).mapInArrow(find_links, "source long, target long")
        )
    )


def _with_component_label(
    df: DataFrame, components: DataFrame, node_col: str, label: str
) -> DataFrame:
    """Add the component id of ``node_col`` as column ``label``, defaulting to the node id for isolated nodes."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(label, F.coalesce("component", node_col)).drop("component")


def _summarize_cells(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each cell's part count, plus the size bounds and representative (``bridge``) of its indexed texts.

    Cells with fewer than two texts or no indexed text are dropped.
    """

    def when_indexed(column: str) -> Column:
        return F.when(F.col("room") >= F.col("size"), F.col(column))

    cells = members.groupBy("cell").agg(
        F.count("*").alias("texts"),
        F.ceil(F.sum("weight") / tile_bytes).alias("parts"),
        F.max_by("text_no", when_indexed("typical")).alias("bridge"),
        F.min(when_indexed("size")).alias("least_size"),
        F.max(when_indexed("room")).alias("most_room"),
    )
    return cells.filter("texts > 1 AND least_size IS NOT NULL")


def _join_members_to_cells(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Join members to ``cells``, keeping those that pass the size filter against the cell's indexed texts."""
    joined = JoinKeyDistribution.of(cells, "cell", "texts").join(
        members, cells.drop("texts"), "cell", spread_by="text_no"
    )
    return joined.filter(_SIZE_FILTER).drop("least_size", "most_room")


def _cluster_texts(
    members: DataFrame,
    cells: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_bytes: int,
) -> DataFrame:
    """Return the ``component`` of every linked text, with its ``text_no`` as ``node``."""
    intra_part = _find_tile_components(
        _build_intra_part_tiles(_join_members_to_cells(members, cells)),
        texts,
        similarity,
        tile_bytes,
    )
    if (split_cells := cells.filter("parts > 1")).isEmpty():
        return intra_part
    cross_part = _find_tile_components(
        _build_cross_part_tiles(members, split_cells, intra_part, tile_bytes),
        texts,
        similarity,
        tile_bytes,
    )
    distribution = JoinKeyDistribution.of(
        stored(intra_part.groupBy("component").count()), "component", "count"
    )
    component_mapping = cross_part.selectExpr(
        "node AS component", "component AS merged"
    )
    relabelled = distribution.join(
        intra_part, component_mapping, "component", spread_by="node", how="left"
    )
    newly_linked = cross_part.join(intra_part, "node", "left_anti")
    return relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    ).unionByName(newly_linked)


def _count_linked_rows(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Count the rows with a similar but non-identical text for each ``text_no``, as ``linked``.

    Every pair of parts in a cell forms a tile. Each text pair is counted once, in the first cell they share.
    """

    def count_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_key_groups(batches, "tile", tile_bytes):
            tile_ids, sides, text_ids, copies = np.array(
                [*map(itemgetter("tile", "side", "text_no", "copies"), rows)]
            ).T
            _, cell_ids = np.unique(
                [cell for row in rows for cell in row["earlier"]], return_inverse=True
            )
            earlier_cells = IdSets(
                cell_ids, np.array([len(row["earlier"]) for row in rows])
            )
            tree = CountTree(
                *similarity.shingle_sets([row["text"] for row in rows]),
                tile_ids,
                similarity.fraction,
            )
            link_counts = np.zeros(len(rows), np.int64)
            for pairs in tree.similar_pairs(
                lambda candidates: (sides[candidates].sum(axis=0) == 0)
                & (earlier_cells.overlaps(candidates) == 0)
            ):
                np.add.at(link_counts, pairs, copies[pairs[::-1]])
            yield pa.record_batch({"text_no": text_ids, "linked": link_counts})

    preceding_window = (
        Window.partitionBy("text_no")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = members.withColumns(
        {
            "earlier": F.collect_list("cell").over(preceding_window),
            "part": _hash_part_id(F.col("parts")),
        }
    )
    side = F.signum(F.col("part") - F.col("partner")).cast("int").alias("side")
    tiles = _replicate_to_tiles(assignments, F.col("parts")).select(
        "text_no", "earlier", "tile", side
    )
    partial_counts = _dealt(tiles, texts).mapInArrow(
        count_tile_links, "text_no long, linked long"
    )
    return partial_counts.groupBy("text_no").agg(F.sum("linked").alias("linked"))


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Assign each document to a near-duplicate group, a connected component of the similarity graph.

    Words are split on whitespace, with A-Z lowercased; shingles are compared by 64-bit hash. A text
    shorter than a shingle counts as one shingle. Null texts and texts without words match nothing.
    The threshold is inclusive. Duplicate rows each get a result.

    Args:
        tile_bytes: Approximate bytes of text from one cell that a task processes at once. Does not affect results.
        count_links: Also return ``n_links``, the number of other rows similar to each row. No pairs are
            stored, but every pair within a group must be verified, which grouping alone does not require.

    Returns:
        ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` (the group's smallest id; null
        only if all its ids are null) and ``is_first``, which marks the document with that id.
    """
    keyed_docs = select_keyed_bytes(documents).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    samples = stored(
        _sample_shingles(keyed_docs, similarity, whole=False)
        .groupBy("digest", "n_shingles", "needed")
        .agg(
            F.min(doc_id_sort_key()).alias("first"),
            F.count("*").alias("copies"),
            F.first("sample").alias("sample"),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )
    texts = materialize_result(
        keyed_docs.sparkSession, lambda: _prefilter_texts(samples, keyed_docs)
    )
    members = materialize_result(
        keyed_docs.sparkSession, lambda: _assign_cells(texts, similarity, tile_bytes)
    )
    cells = stored(_summarize_cells(members, tile_bytes))

    components = _cluster_texts(members, cells, texts, similarity, tile_bytes)
    labelled = _with_component_label(
        samples.drop("sample", "needed"), components, "text_no", "label"
    )
    if count_links:
        link_counts = _count_linked_rows(
            _join_members_to_cells(members, cells), texts, similarity, tile_bytes
        )
        labelled = labelled.join(link_counts, "text_no", "left")
    labelled = stored(labelled)
    first_docs = labelled.groupBy("label").agg(
        F.min("first")["doc_key"].alias("first_key"), F.count("*").alias("texts")
    )
    first_docs = stored(first_docs)
    grouped = JoinKeyDistribution.of(first_docs, "label", "texts").join(
        labelled, first_docs, "label", spread_by="text_no"
    )
    keyed_docs = JoinKeyDistribution.of(labelled, "digest", "copies").join(
        keyed_docs.drop("text"), grouped, "digest", spread_by="doc_key"
    )

    has_words = F.col("n_shingles") > 0
    first_key = F.when(has_words, F.col("first_key")).otherwise(F.col("doc_key"))
    n_links = F.when(has_words, F.col("copies") - 1 + F.zeroifnull("linked")).otherwise(
        0
    )
    return keyed_docs.select(
        "doc_key.doc_id",
        "doc_key",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        (first_key == F.col("doc_key")).alias("is_first"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties between rows with the same id and text are broken by the remaining columns.
    """
    return keep_first_per_group(
        documents, find_near_duplicate_groups(documents, similarity, tile_bytes)
    )
