"""Exact Jaccard similarity join on document shingle sets, using parity sketches.

Each shingle flips one bit of a set's sketch, so the Hamming distance between two sketches is a
lower bound on the size of the sets' symmetric difference. Linked sets differ in at most d
shingles, so by the pigeonhole principle they match on at least one of any d + 1 sketch blocks.
Sketch size grows with set size, in bands that double.

1. *Screening.* A single frequency count over the densest blocks of all sets prunes the sets that
   share too few of them with other sets. This excludes most documents from further processing.
2. *Pigeonhole join.* The remaining distinct sets are joined on their d + 1 rarest blocks, so a
   passage quoted by many documents does not turn them into candidate pairs.
3. *Verification.* Candidate pairs are compared in tiles of bounded size, first by Hamming distance
   and then shingle by shingle.

Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tagtally.graph.components import connected_components
from tagtally.llm.kernels import sketches
from tagtally.llm.kernels.sketches import SketchScheme
from tagtally.llm.text import (
    DOCUMENT_KEY,
    attach_findings,
    join_on_document_key,
    select_with_document_key,
    encode_utf8,
)
from tagtally.operators.skew import HotKeys, with_group_stats
from tagtally.storage import ScratchTable, Workspace, materialize

# Approximate limits on the sets and shingles per chunk. Each tile contains two chunks.
CHUNK_SETS = 1024
CHUNK_SHINGLES = 1 << 20

_GROUP_KEY = ("leader", "band")


@dataclass(frozen=True)
class JaccardJoin:
    """All similarity links in a corpus. Documents with equal sets are not expanded into pairs."""

    # One row per document: doc_id, n_shingles, class_id (the minimum doc_id with the same set) and
    # n_links (the number of other rows it links to, including those in its own class).
    classes: DataFrame
    # One row per linked pair of distinct sets: class_id, other_class_id and similarity.
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    scheme: SketchScheme = SketchScheme(),
    chunk_sets: int = CHUNK_SETS,
) -> JaccardJoin:
    """Find all links between document shingle sets, as defined in ``near_duplicate_groups``.

    A group of n near-duplicates has up to n^2/2 links, so prefer ``near_duplicate_groups`` when
    only group membership is needed.
    """
    with Workspace() as workspace:
        search = _CandidateSearch(documents, scheme, chunk_sets, workspace)
        links = workspace.save(search.all_links())
        representatives = _with_link_counts(search.sets.drop("shingles"), links).select(
            "digest", col("example").alias("first"), "n_links"
        )
        classes = search.documents(
            representatives, "class_id", zeroifnull("n_links").alias("n_links")
        )
        for endpoint in ("one", "other"):
            examples = search.sets.select(col("node").alias(endpoint), "example")
            links = (
                links.join(examples, endpoint)
                .withColumn(endpoint, col("example"))
                .drop("example")
            )
        links = links.select(
            least("one", "other").doc_id.alias("class_id"),
            greatest("one", "other").doc_id.alias("other_class_id"),
            "similarity",
        )
        return JaccardJoin(
            materialize(classes.drop("text_hash", "is_first")), materialize(links)
        )


def near_duplicate_groups(
    documents: DataFrame,
    scheme: SketchScheme = SketchScheme(),
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return each document's ``DOCUMENT_KEY``, ``n_shingles``, ``component_id`` and ``is_first``.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A document's set consists of
    its distinct shingles. A text shorter than a shingle counts as one shingle, while a null or
    blank text has none and is never linked. Two documents are linked if the Jaccard similarity of
    their sets meets the scheme's threshold. The first document in a component is the one with the
    minimum ``doc_id``, which becomes the ``component_id``. Null ids sort last, and ties are broken
    by text hash.

    Pairs that are already connected are skipped, so the cost of a large group of near-duplicates
    is linear in its size.
    """
    with Workspace() as workspace:
        search = _CandidateSearch(documents, scheme, chunk_sets, workspace)
        sets_with_roots = _with_roots(
            search.sets.select("node", "digest", "example"), search.components()
        )
        representatives = with_group_stats(
            workspace.save(sets_with_roots), ["root"], ["node"], first=F.min("example")
        )
        return materialize(
            search.documents(representatives.select("digest", "first"), "component_id")
        )


def drop_near_duplicates(
    documents: DataFrame, scheme: SketchScheme = SketchScheme()
) -> DataFrame:
    """Keep the first row per group from ``near_duplicate_groups``, without exact duplicates."""
    groups = near_duplicate_groups(documents, scheme)
    key_counts = materialize(groups.where("is_first").groupBy(*DOCUMENT_KEY).count())
    unique_keys = key_counts.where(col("count") == 1)
    duplicate_keys = key_counts.where(col("count") > 1)
    unique_docs = join_on_document_key(documents, unique_keys, "left_semi")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = join_on_document_key(documents, duplicate_keys, "left_semi")
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


class _CandidateSearch:
    """Groups distinct candidate sets so that every linked pair shares at least one group."""

    def __init__(
        self,
        documents: DataFrame,
        scheme: SketchScheme,
        chunk_sets: int,
        workspace: Workspace,
    ):
        self._scheme = scheme
        self._chunk_sets = chunk_sets
        self._save = workspace.save
        self._profiles = self._screen(documents)
        self.sets = self._distinct_sets(documents)
        self._members = self._pigeonhole_join()

    def documents(
        self, representatives: DataFrame, output_col: str, *extra_cols: Column
    ) -> DataFrame:
        """Return every document with its representative's id in ``output_col``.

        The representative is the ``first`` for its ``digest``, defaulting to the document itself.
        """
        hot_keys = HotKeys(self.sets, "digest", "copies")
        representative = coalesce("first", _document_sort_key())
        return hot_keys.join(
            self._profiles, representatives, "node", how="left"
        ).select(
            *DOCUMENT_KEY,
            col("size").alias("n_shingles"),
            representative.doc_id.alias(output_col),
            (representative == _document_sort_key()).alias("is_first"),
            *extra_cols,
        )

    def all_links(self) -> DataFrame:
        members = self._members.withColumn("root", col("node"))
        tiles = _replicate_to_tiles(members, sequence(lit(0), col("chunks") - 1))
        return self._link(tiles, spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return the connected component ``root`` of each linked ``node``.

        The first pass compares each chunk with itself and with its group's first member. This
        resolves all single-chunk groups and connects most of a large group of near-duplicates.
        Only members outside the first member's component are then compared with the other chunks.
        """
        is_first = col("node") == col("first")
        all_chunks = sequence(lit(0), col("chunks") - 1)
        chunk_assignments = self._members.withColumn(
            "chunk", explode(when(is_first, all_chunks).otherwise(array("chunk")))
        ).withColumn("root", col("node"))
        links = self._save(
            self._link(_replicate_to_tiles(chunk_assignments, array("chunk"))).select(
                "one", "other"
            )
        )
        roots = connected_components(links)

        large_groups = self._members.where(col("chunks") > 1)
        if large_groups.isEmpty():
            return roots
        extra_links = self._save(
            self._link(self._open_tiles(self._save(_with_roots(large_groups, roots))))
        )
        return (
            roots
            if extra_links.isEmpty()
            else connected_components(links.union(extra_links["one", "other"]))
        )

    def _screen(self, documents: DataFrame) -> DataFrame:
        """Assign each document a ``node`` id and flag link candidates with ``may_link``."""
        texts = select_with_document_key(documents, encode_utf8("text").alias("text"))
        schema = texts.select(*DOCUMENT_KEY).schema.toDDL()
        profiled = texts.mapInArrow(
            partial(sketches.profile_texts, scheme=self._scheme),
            f"{schema}, size bigint, digest binary, keys array<bigint>, needed int",
        ).withColumns({"node": monotonically_increasing_id(), "listed": size("keys")})
        with ScratchTable(profiled) as profiles:
            unshared_counts = (
                profiles.select("node", explode("keys").alias("key"))
                .groupBy("key")
                .agg(F.min("node").alias("node"), count("*").alias("holders"))
                .where(col("holders") == 1)
                .groupBy("node")
                .agg(count("*").alias("unshared"))
            )
            shared_count = col("listed") - coalesce("unshared", lit(0))
            return self._save(
                profiles.join(unshared_counts, "node", "left")
                .withColumn("may_link", shared_count >= col("needed"))
                .select("node", *DOCUMENT_KEY, "size", "digest", "may_link")
            )

    def _distinct_sets(self, documents: DataFrame) -> DataFrame:
        """Return one ``node`` per candidate set, with ``shingles``, ``example`` and ``copies``."""
        classes = (
            self._profiles.where("may_link")
            .groupBy("digest")
            .agg(
                F.min("node").alias("node"),
                F.min(_document_sort_key()).alias("example"),
                count("*").alias("copies"),
            )
            .select("*", "example.doc_id", "example.text_hash")
        )
        # Rows with the same id and text all match the join, so deduplicate again afterwards.
        texts = (
            attach_findings(documents.select("doc_id", "text"), classes)
            .where(isnotnull("node"))
            .select(
                "node", "digest", "example", "copies", encode_utf8("text").alias("text")
            )
            .dropDuplicates(["node"])
        )
        schema = f"{texts.drop('text').schema.toNullable().toDDL()}, shingles binary"
        return self._save(
            texts.mapInArrow(
                partial(sketches.shingle_texts, scheme=self._scheme), schema
            )
        )

    def _pigeonhole_join(self) -> DataFrame:
        """Return the members of each candidate group, hash-partitioned into ``chunks``.

        A block's *leader* is the smallest node containing it. A set is assigned to the leader's
        group for each block it probes, so near-duplicates are paired once or twice rather than
        once per block.
        """
        block_keys = self.sets.select("node", "shingles").mapInArrow(
            partial(sketches.list_blocks, scheme=self._scheme),
            "node bigint, band bigint, probes bigint, keys array<bigint>",
        )
        with Workspace() as workspace:
            # Blocks unique to a set are its rarest, so skip its ``unused`` most common shared ones.
            blocks = workspace.save(block_keys).select(
                "node",
                "band",
                (size("keys") - col("probes")).alias("unused"),
                explode("keys").alias("key"),
            )
            shared_blocks = workspace.save(
                blocks.groupBy("key")
                .agg(count("*").alias("holders"), F.min("node").alias("leader"))
                .where(col("holders") > 1)
            )
            frequency_window = Window.partitionBy("node", "band").orderBy(
                desc("holders"), "key"
            )
            members = workspace.save(
                HotKeys(shared_blocks, "key", "holders")
                .join(blocks, shared_blocks, "node")
                .withColumn("place", row_number().over(frequency_window))
                .where(col("place") > col("unused"))
                .select(*_GROUP_KEY, "node")
                .distinct()
            )
            members_with_stats = with_group_stats(
                members, _GROUP_KEY, ["node"], members=count("*"), first=F.min("node")
            ).where(col("members") > 1)
            return self._save(
                members_with_stats.withColumn(
                    "chunks", self._chunks(col("members"))
                ).withColumn("chunk", pmod(F.hash("node"), "chunks"))
            )

    def _open_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each member outside its group's main component with all the others.

        The main component (``bulk``) is the one containing the group's first member.
        """
        main_root = F.max(when(col("node") == col("first"), col("root")))
        with_main_root = self._save(
            with_group_stats(members, _GROUP_KEY, ["node"], bulk=main_root)
        )
        is_outside = col("root") != col("bulk")
        with_counts = with_group_stats(
            with_main_root, _GROUP_KEY, ["node"], outside=count_if(is_outside)
        )

        n_outside_chunks = self._chunks(col("outside"))
        n_main_chunks = self._chunks(col("members") - col("outside"))
        node_hash = F.hash("node")
        chunk = when(is_outside, pmod(node_hash, n_outside_chunks)).otherwise(
            n_outside_chunks + pmod(node_hash, n_main_chunks)
        )
        chunk_assignments = with_counts.where(col("outside") > 0).withColumn(
            "chunk", chunk
        )
        n_partner_chunks = when(is_outside, n_outside_chunks + n_main_chunks).otherwise(
            n_outside_chunks
        )
        return _replicate_to_tiles(
            chunk_assignments, sequence(lit(0), n_partner_chunks - 1)
        )

    def _chunks(self, n_sets: Column) -> Column:
        """Return the number of chunks needed for ``n_sets`` sets in the row's size band."""
        max_sets_by_shingles = CHUNK_SHINGLES / (
            sketches.FIRST_BAND * F.pow(lit(2), "band")
        )
        return ceil(
            n_sets / least(ceil(max_sets_by_shingles), lit(self._chunk_sets))
        ).cast("int")

    def _link(self, tiles: DataFrame, spanning: bool = True) -> DataFrame:
        tile_key = (*_GROUP_KEY, "host_chunk", "guest_chunk")
        kernel = partial(sketches.link_tiles, scheme=self._scheme, spanning=spanning)
        return (
            tiles.select(*tile_key, "chunk", "node", "root")
            .join(self.sets.select("node", "shingles"), "node")
            .repartition(*tile_key)
            .sortWithinPartitions(*tile_key, "node")
            .mapInArrow(kernel, from_arrow_schema(sketches.LINKS_SCHEMA))
        )


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY)


def _replicate_to_tiles(members: DataFrame, partner_chunks: Column) -> DataFrame:
    """Replicate each member to the tiles pairing its ``chunk`` with each of ``partner_chunks``."""
    return members.withColumn("partner", explode(partner_chunks)).withColumns(
        {
            "host_chunk": least("chunk", "partner"),
            "guest_chunk": greatest("chunk", "partner"),
        }
    )


def _with_link_counts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other documents with the same set or a linked set."""
    directed_links = links.selectExpr(
        "stack(2, one, other, other, one) AS (node, partner)"
    )
    linked_doc_counts = (
        directed_links.join(
            sets.select(col("node").alias("partner"), "copies"), "partner"
        )
        .groupBy("node")
        .agg(F.sum("copies").alias("reached"))
    )
    n_links = col("copies") - 1 + zeroifnull("reached")
    return sets.join(linked_doc_counts, "node", "left").withColumn("n_links", n_links)


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
