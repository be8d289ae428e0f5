"""An exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The global n-gram ordering is partitioned into fragments, and each document's set into one segment
per fragment. Overlaps are counted per fragment and summed per pair (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", ICDE 2017).

Three filters prune the candidate pairs without introducing false negatives:

1. Documents with identical sets form an equivalence class, and only one representative is joined.
2. The leading fragments are counted first. A set is pruned if it has too many unique n-grams there
   to reach the threshold with any other set. Most sets are pruned and need no further fragments.
3. Matching sets must share one of their rarest n-grams, at a position early enough for the rest to
   reach the threshold. This is prefix and positional filtering (Xiao et al., "Efficient similarity
   joins for near duplicate detection", WWW 2008).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.shingles import build_shingle_set
from airstrata.operators.components import component_labels, relabel
from airstrata.operators.joins import adaptive_skew_join
from airstrata.operators.rows import first_per_key
from airstrata.session import materialize_and_clean_shuffles as store


class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity of `percent` or more.

    Null, empty or blank text has no shingles and never matches; long text is not truncated. Each
    row is treated as a separate document, even if it is a duplicate or its `doc_id` is null or not
    unique. Columns other than `doc_id` and `text` are ignored, and empty input yields empty output.
    Shingles are compared by 64-bit hash. The constructor runs the filters eagerly and materializes
    their results in the shared directory.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        percent: int = 80,
        num_fragments: int = 8,
        block_size: int = 1024,
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent.")
        self._documents = documents
        self._percent = percent
        self._block_size = block_size

        # Cover 1.5 times the fraction of a set's n-grams that may be missing from a matching set.
        num_leading = min(
            num_fragments,
            max(1, math.ceil(num_fragments * 1.5 * (100 - percent) / 100)),
        )
        profiles = documents.select(
            _row_key(), build_shingle_set("text", width, num_fragments, num_leading)
        )
        profiles = profiles.toDF("key", "set").select("key", "set.*")
        profiles = store(profiles.withColumn("set_id", F.monotonically_increasing_id()))
        self._rows = profiles.select("key", "size", "digest")

        order_by = F.asc_nulls_last("key.doc_id"), "key", "set_id"
        classes = first_per_key(
            profiles.filter(F.col("size") > 0), ["digest"], *order_by
        )
        self._classes = store(self._screened(classes))

        candidates = self._classes.filter("linkable").select("key", "set_id")
        texts = adaptive_skew_join(
            documents.select(_row_key(), "text"), candidates, ["key"]
        )
        full_set = build_shingle_set("text", width, num_fragments, num_fragments).alias(
            "set"
        )
        sets = first_per_key(texts, ["set_id"], "key").select("set_id", full_set)
        self._sets = store(sets.select("set_id", "set.size", "set.segments"))
        self._prefixes = store(self._rarest_grams())

    def members(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `class_id` (lowest id with the same set)."""
        return self._per_row(self._classes.select("digest", "key.doc_id"), "class_id")

    def links(self) -> DataFrame:
        """Return all matching class pairs: their ids `a` and `b`, `n_shared` and `n_union`."""
        links = self._linked(self._pairs_across(_with_initial_labels(self._prefixes)))
        ids = self._classes.select("set_id", "key.doc_id")
        for side in "a", "b":
            links = adaptive_skew_join(links, ids.toDF(side, f"{side}_id"), [side])
        sorted_ids = F.array_sort(F.array("a_id", "b_id"))
        return links.select(
            sorted_ids[0].alias("a"), sorted_ids[1].alias("b"), "n_shared", "n_union"
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (lowest connected id)."""
        return self._per_row(
            self._leaders().select("digest", "leader.doc_id"), "component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return one row per connected component: the lowest-id document, with all its columns."""
        representatives = (
            self._leaders().filter(F.col("key") == F.col("leader")).select("key")
        )
        retained_keys = representatives.union(
            self._rows.filter(F.col("size") == 0).select("key")
        )
        documents = self._documents.select(_row_key(), F.struct("*").alias("document"))
        documents = adaptive_skew_join(documents, retained_keys, ["key"], "left_semi")
        return documents.dropDuplicates(["key"]).select("document.*")

    def _per_row(self, ids_by_digest: DataFrame, id_column: str) -> DataFrame:
        rows = adaptive_skew_join(
            self._rows, ids_by_digest.toDF("digest", id_column), ["digest"], "left"
        )
        group_id = F.coalesce(id_column, "key.doc_id").alias(id_column)
        return rows.select("key.doc_id", F.col("size").alias("n_shingles"), group_id)

    def _screened(self, classes: DataFrame) -> DataFrame:
        """Flag each class as `linkable` unless its leading fragments rule out any match."""
        ngrams = classes.select(
            "set_id", F.explode(F.flatten("segments")).alias("gram")
        )
        frequencies = ngrams.groupBy("gram").agg(
            F.max("set_id").alias("set_id"), F.count("*").alias("n")
        )
        unique_counts = frequencies.filter(F.col("n") == 1).groupBy("set_id").count()
        is_linkable = self._enough(F.col("size") - F.zeroifnull("count"), F.col("size"))
        joined = adaptive_skew_join(classes, unique_counts, ["set_id"], "left")
        return joined.select("set_id", "key", "digest", is_linkable.alias("linkable"))

    def _rarest_grams(self) -> DataFrame:
        """Return each set's prefix: the n-grams that could be the rarest one shared with a match.

        `reach` counts the set's n-grams from that position onward, an upper bound on the overlap.
        `novelty` measures how much of the set is unique to it, and is lowest for the original in a
        group of near-duplicates.
        """
        ngrams = self._sets.select(
            "set_id", "size", F.explode(F.flatten("segments")).alias("gram")
        )
        frequencies = store(ngrams.groupBy("gram").count().filter(F.col("count") > 1))
        num_shared = F.size("ranked")
        prefix_length = (
            num_shared - F.expr(f"(size * {self._percent} + 99) div 100") + 1
        )
        prefix = F.slice("ranked.gram", 1, prefix_length.cast("int"))
        return (
            adaptive_skew_join(ngrams, frequencies, ["gram"])
            .groupBy("set_id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("ranked"),
                (1 - F.sum(1 - 1 / F.col("count")) / F.col("size")).alias("novelty"),
            )
            .filter(prefix_length > 0)
            .select(
                "set_id",
                "size",
                "novelty",
                num_shared.alias("shared"),
                F.posexplode(prefix),
            )
            .selectExpr(
                "col AS gram", "set_id", "size", "novelty", "shared - pos AS reach"
            )
        )

    def _leaders(self) -> DataFrame:
        """Return the classes, with `leader` set to the key of their component's lowest-id document.

        Each set is first compared with one likely original, which connects most near-duplicates
        with a single pair each. The remaining candidates are then verified, skipping pairs that are
        already connected.
        """
        hub_labels = component_labels(self._linked(self._pairs_with_hubs()))
        prefixes = store(
            relabel(_with_initial_labels(self._prefixes), "label", hub_labels)
        )
        cross_links = self._linked(self._pairs_across(prefixes))
        merged_labels = component_labels(
            relabel(relabel(cross_links, "a", hub_labels), "b", hub_labels)
        )

        classes = _with_initial_labels(self._classes)
        classes = store(
            relabel(relabel(classes, "label", hub_labels), "label", merged_labels)
        )
        representative = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key")).alias(
            "leader"
        )
        return adaptive_skew_join(
            classes, store(classes.groupBy("label").agg(representative)), ["label"]
        )

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each set with its lowest-novelty hub. An n-gram's hub is its lowest-novelty set."""
        entry = F.struct("novelty", "set_id", "size", "reach")
        hubs = store(self._prefixes.groupBy("gram").agg(F.min(entry).alias("hub")))
        return (
            adaptive_skew_join(self._prefixes, hubs, ["gram"])
            .filter(
                (F.col("set_id") != F.col("hub.set_id"))
                & self._may_link(entry, F.col("hub"))
            )
            .groupBy(F.col("set_id").alias("a"))
            .agg(F.min("hub")["set_id"].alias("b"))
        )

    def _pairs_across(self, prefixes: DataFrame) -> DataFrame:
        """Return all candidate pairs that have different labels and pass the prefix filter.

        Each n-gram's sets are salted into blocks, and each pair of blocks gets its own join key.
        Sets with the n-gram's most common label go in the last blocks, which are never joined with
        each other.
        """
        count = F.col("count")
        block_counts = (
            prefixes.groupBy("gram", "label")
            .count()
            .groupBy("gram")
            .agg(
                F.max_by("label", count).alias("commonest"),
                F.ceil(F.max(count) / self._block_size).alias("inner"),
                F.ceil((F.sum(count) - F.max(count)) / self._block_size).alias("outer"),
            )
            .filter(F.col("outer") > 0)
        )
        has_top_label = F.col("label") == F.col("commonest")
        top_blocks = F.col("inner")
        other_blocks = F.col("outer")
        salt = F.xxhash64("set_id")
        num_replicas = F.when(has_top_label, other_blocks).otherwise(
            other_blocks + top_blocks
        )
        salted = adaptive_skew_join(prefixes, store(block_counts), ["gram"]).select(
            "gram",
            F.when(has_top_label, other_blocks + F.pmod(salt, top_blocks)).otherwise(
                F.pmod(salt, other_blocks)
            ),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)),
            F.struct("size", "set_id", "reach", "label"),
        )
        small, large = F.col("small"), F.col("large")
        smaller_sets = salted.toDF("gram", "row", "column", "small").filter(
            self._may_link(small, small)
        )
        larger_sets = salted.toDF("gram", "column", "row", "large")
        return (
            adaptive_skew_join(smaller_sets, larger_sets, ["gram", "row", "column"])
            .filter(small["label"] != large["label"])
            .filter(self._may_link(small, large) & (small < large))
            .select(small["set_id"].alias("a"), large["set_id"].alias("b"))
            .distinct()
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        segments = self._sets.select("set_id", "size", F.posexplode("segments"))
        segments = segments.filter(F.size("col") > 0)
        left, right = (
            segments.toDF(side, f"{side}_size", "fragment", f"{side}_grams")
            for side in "ab"
        )
        partial_overlap = F.size(F.array_intersect("a_grams", "b_grams"))
        return (
            adaptive_skew_join(
                adaptive_skew_join(pairs, left, ["a"]), right, ["b", "fragment"]
            )
            .groupBy("a", "b", "a_size", "b_size")
            .agg(F.sum(partial_overlap).alias("n_shared"))
            .selectExpr("a", "b", "n_shared", "a_size + b_size - n_shared AS n_union")
            .filter(self._enough(F.col("n_shared"), F.col("n_union")))
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        max_overlap = F.least(left["reach"], right["reach"])
        return self._enough(max_overlap, left["size"] + right["size"] - max_overlap)

    def _enough(self, intersection_size: Column, union_size: Column) -> Column:
        return 100 * intersection_size >= self._percent * union_size


def _with_initial_labels(sets: DataFrame) -> DataFrame:
    return sets.withColumn("label", F.col("set_id"))


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids, if their texts differ."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
