"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

Implements the PPJoin+ filters (Xiao, Wang, Lin and Yu, WWW 2008). Shingles are sorted by ascending
document frequency. Two similar sets must share one of their first few shingles, so only those
prefixes are joined. Length, positional and suffix filters then prune most candidate pairs, and
each remaining pair is verified once on its full sets. Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from staylens.functions.evaluation import compute_once
from staylens.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    find_run_starts,
    to_list_array,
)
from staylens.llm.components import connected_components
from staylens.llm.corpus_counts import CorpusCounter, KeyCounts, KeyOccurrences
from staylens.llm.runtime import Columns, stored
from staylens.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts, mix64, hash_ngrams

_MIN_BLOCK_BYTES = 3 << 20
_SIGNATURE_WORDS = 16
_FINGERPRINT_COLUMNS = ["size", "sum_a", "sum_b"]
_SHINGLE_SET_SCHEMA = "doc_id long, size long, sum_a long, sum_b long, prefix array<long>, suffix array<long>"
_PAIR_COLUMNS = ["left_id", "right_id"]
_PAIR_ORDERINGS = (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus preprocessed for the similarity join. Create one with ``JaccardJoin.of``.

    Documents with identical shingle sets form an equivalence class, identified by its smallest
    ``doc_id``, and only classes are compared. ``members`` has ``doc_id, n_shingles, class_id`` for
    every input row.

    - A text shorter than the shingle width has a single shingle containing all of its words.
    - A null text or one without words has no shingles. It forms its own class and matches nothing.
    - A row with a null ``doc_id`` matches nothing, and its class and component are null.
    - Duplicate rows belong to the same class, and each gets an output row. Different texts with
      the same ``doc_id`` are not distinguished, so their groups may merge.
    - The threshold is inclusive. Empty input produces empty results.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction
    tile_rows: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.75,
        tile_rows: int = 256,
        block_bytes: int | None = None,
    ) -> "JaccardJoin":
        """Build each document's sorted shingle set. Words are split on ASCII whitespace.

        ``tile_rows`` and ``block_bytes`` control task size and never affect the result.
        """
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        docs = docs.select(col("doc_id").cast("long"), "text")
        shingled = stored(
            CorpusCounter.sized_for(docs, block_bytes, _MIN_BLOCK_BYTES).map_blocks(
                docs,
                lambda block: _ShingleSetBlock(block, shingle_words, exact_threshold),
                _SHINGLE_SET_SCHEMA,
            )
        )
        duplicate_sets = stored(
            shingled.filter("size > 0")
            .groupBy(*_FINGERPRINT_COLUMNS)
            .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
            .filter("first_id < last_id")
        )
        class_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))
        classified = shingled.join(
            duplicate_sets, _FINGERPRINT_COLUMNS, "left"
        ).withColumn("class_id", class_id)
        sets = classified.filter(
            (size("prefix") > 0) & (col("doc_id") == col("class_id"))
        )
        return cls(
            classified.select("doc_id", col("size").alias("n_shingles"), "class_id"),
            stored(sets.select(col("doc_id").alias("id"), "size", "prefix", "suffix")),
            exact_threshold,
            tile_rows,
        )

    def links(self) -> DataFrame:
        """Return all similar class pairs, with ``left_id < right_id`` and their ``similarity``.

        The pair count is quadratic in the size of a near-duplicate cluster. ``components`` does
        not need all of these pairs.
        """
        candidates = self._pairs_across(self.sets.withColumn("group", col("id")))
        return self._verified(candidates, self.sets)

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each."""
        class_sizes = stored(
            self.members.filter("n_shingles > 0").groupBy("class_id").count()
        )
        edges = [
            struct(col(src).alias("own"), col(dst).alias("class_id"))
            for src, dst in _PAIR_ORDERINGS
        ]
        neighbours = (
            self.links().select(inline(array(*edges))).join(class_sizes, "class_id")
        )
        match_counts = neighbours.select(
            col("own").alias("class_id"), "count"
        ).unionByName(class_sizes.withColumn("count", col("count") - 1))
        totals = stored(
            match_counts.groupBy("class_id").agg(F.sum("count").alias("n_links"))
        )
        return self.members.join(totals, "class_id", "left").select(
            *self.members.columns, coalesce("n_links", lit(0)).alias("n_links")
        )

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest ``doc_id`` in each component.

        Each class is first compared with one centre class per prefix shingle, which connects a
        large near-duplicate cluster using a linear number of pairs. The full join then runs only
        across the resulting groups, since an edge within a group cannot change a component.
        """
        centre_pairs = stored(self._pairs_with_centres())
        groups = connected_components(
            stored(self._verified(centre_pairs, self.sets))
        ).toDF("id", "group")
        grouped = self.sets.join(groups, "id", "left")
        grouped = stored(grouped.withColumn("group", coalesce("group", "id")))
        unchecked_pairs = self._pairs_across(grouped).join(
            centre_pairs, _PAIR_COLUMNS, "left_anti"
        )
        cross_group_edges = self._verified(unchecked_pairs, grouped, "group")
        merged = connected_components(stored(cross_group_edges)).toDF(
            "group", "component"
        )
        return (
            self.members.join(
                groups.withColumnRenamed("id", "class_id"), "class_id", "left"
            )
            .withColumn("group", coalesce("group", "class_id"))
            .join(merged, "group", "left")
            .select(
                *self.members.columns,
                coalesce("component", "group").alias("component_id"),
            )
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode prefixes into postings. ``rest`` counts the shingles from that position on."""
        exploded = sets.select("*", posexplode("prefix").alias("place", "shingle"))
        p, q = self.threshold.as_integer_ratio()
        suffix_length = expr(f"(size * {p} - 1) div {q}")
        remaining = suffix_length + size("prefix") - col("place")
        return exploded.withColumn("rest", remaining).drop("prefix", "suffix")

    def _reaches(self, overlap: Column) -> Column:
        """Check whether sets ``a`` and ``b`` meet the similarity threshold with this overlap."""
        p, q = self.threshold.as_integer_ratio()
        return overlap.cast("long") * (p + q) >= (col("a.size") + col("b.size")) * p

    def _within_bounds(self) -> Column:
        """Build the length and positional filters. Similar pairs pass at their first shared shingle."""
        length_filter = self._reaches(least("a.size", "b.size"))
        return length_filter & self._reaches(least("a.rest", "b.rest"))

    def _suffixes_agree(self) -> Column:
        """Build the suffix filter. Each differing signature bit implies an unmatched shingle."""
        bit_counts = (
            f"bit_count(a.signature[{i}] ^ b.signature[{i}])"
            for i in range(_SIGNATURE_WORDS)
        )
        hamming_distance = reduce(add, map(expr, bit_counts))
        return self._reaches(
            shiftright(col("a.rest") + col("b.rest") - hamming_distance, 1)
        )

    def _pairs_with_centres(self) -> DataFrame:
        """Pair each posting with its shingle's centre: the set with the lowest share of rarer ones."""
        postings = self._postings(self.sets)
        centrality = col("rest") / col("size")
        centres = postings.groupBy("shingle").agg(
            *[max_by(name, centrality).alias(name) for name in ("id", "size", "rest")],
            F.count("*").alias("holders"),
        )
        centres = stored(centres.filter("holders > 1"))
        joined = postings.alias("a").join(centres.alias("b"), "shingle")
        return _distinct_pairs(joined.filter(self._within_bounds()))

    def _pairs_across(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets have different ``group`` values.

        At least one set in each such pair is outside the largest group for the shared shingle.
        These minority postings are joined to all postings of that shingle. The join is tiled to
        handle skew, so a frequent shingle is spread over many tasks.
        """
        postings = self._postings(sets)
        total_count = F.sum("count")
        max_count = F.max("count")
        tile_size = greatest(lit(self.tile_rows), sqrt(total_count * self.tile_rows))
        tile_grids = (
            postings.groupBy("shingle", "group")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("group", "count").alias("largest_group"),
                ceil((total_count - max_count) / tile_size).alias("tile_rows"),
                ceil(total_count / tile_size).alias("tile_columns"),
            )
            .filter("tile_rows > 0")
        )
        with_signatures = stored(
            _with_signatures(postings.join(stored(tile_grids), "shingle"), sets)
        )

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            salted = df.withColumn(salt_col, pmod(xxhash64("id"), col(f"{salt_col}s")))
            return salted.withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )

        minority_postings = assign_tiles(
            with_signatures.filter("group != largest_group"), "tile_row", "tile_column"
        )
        all_postings = assign_tiles(with_signatures, "tile_column", "tile_row")
        is_canonical_pair = expr("b.group = b.largest_group OR a.group < b.group")
        join_keys = ["shingle", "tile_row", "tile_column"]
        joined = minority_postings.alias("a").join(all_postings.alias("b"), join_keys)
        return _distinct_pairs(
            joined.filter(
                is_canonical_pair & self._within_bounds() & self._suffixes_agree()
            )
        )

    def _verified(
        self, pairs: DataFrame, sets: DataFrame, id_col: str = "id"
    ) -> DataFrame:
        """Return the pairs that meet the threshold, identifying each side by its ``id_col`` value."""
        sets = sets.withColumn("shared", concat("prefix", "suffix"))
        sets = sets.select("id", "size", "shared", col(id_col).alias("name"))
        overlap = size(array_intersect("a.shared", "b.shared"))
        return (
            pairs.join(sets.alias("a"), col("left_id") == col("a.id"))
            .join(sets.alias("b"), col("right_id") == col("b.id"))
            .withColumn("overlap", compute_once(overlap))
            .filter(self._reaches(col("overlap")))
            .select(
                col("a.name").alias("left_id"),
                col("b.name").alias("right_id"),
                expr("overlap / (a.size + b.size - overlap)").alias("similarity"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, preserving all columns.

    Duplicate rows are reduced to one. Rows without words or with a null ``doc_id`` match nothing,
    so they are kept. ``options`` are passed to ``JaccardJoin.of``.
    """
    components = JaccardJoin.of(docs, **options).components().filter("n_shingles > 0")
    duplicate_ids = stored(
        components.groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS stays"), F.count("*").alias("rows")
        )
        .filter("doc_id IS NOT NULL AND (NOT stays OR rows > 1)")
    )
    deduplicated = docs.join(duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    retained_ids = duplicate_ids.filter("stays").select("doc_id")
    if retained_ids.count():
        duplicate_rows = docs.join(retained_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(docs["*"])


def _distinct_pairs(joined: DataFrame) -> DataFrame:
    ids = col("a.id"), col("b.id")
    pairs = joined.filter(ids[0] != ids[1]).select(least(*ids), greatest(*ids))
    return pairs.toDF(*_PAIR_COLUMNS).distinct()


def _with_signatures(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to each posting a bitmap signature of the shingles that follow it in its set.

    Shingles are bucketed by hash, and each signature bit is the parity of one bucket's size.
    """

    @arrow_udf("array<array<long>>")
    def compute_signatures(
        shingle_lists: pa.Array, position_lists: pa.Array
    ) -> pa.Array:
        set_signatures = []
        for shingles, positions in zip(shingle_lists, position_lists, strict=True):
            buckets = shingles.values.to_numpy() % (64 * _SIGNATURE_WORDS)
            positions = positions.values.to_numpy()
            # Row n covers the shingles after the n-th posting position, up to and including the next.
            row_indices = (
                np.searchsorted(positions, np.arange(positions[0] + 1, len(buckets)))
                - 1
            )
            buckets = buckets[positions[0] + 1 :]
            parity_bits = np.zeros((len(positions), _SIGNATURE_WORDS), np.int64)
            np.bitwise_xor.at(
                parity_bits, (row_indices, buckets >> 6), 1 << (buckets & 63)
            )
            set_signatures.append(np.bitwise_xor.accumulate(parity_bits[::-1])[::-1])
        words = np.concatenate(set_signatures).ravel()
        signatures = to_list_array(
            words, np.arange(0, len(words) + 1, _SIGNATURE_WORDS)
        )
        return to_list_array(
            signatures, lengths_to_offsets([len(matrix) for matrix in set_signatures])
        )

    other_columns = [
        name for name in postings.columns if name not in ("id", "place", "size")
    ]
    postings_by_set = postings.groupBy("id", "size").agg(
        sort_array(collect_list(struct("place", *other_columns))).alias("posting")
    )
    full_sets = sets.select("id", "size", concat("prefix", "suffix").alias("shared"))
    return (
        postings_by_set.join(full_sets, ["id", "size"])
        .withColumn("signature", compute_signatures("shared", col("posting.place")))
        .select("id", "size", inline(arrays_zip("posting", "signature")))
        .select("id", "size", "posting.*", "signature")
    )


class _ShingleSetBlock:
    """Shingle sets for one block of documents."""

    def __init__(self, rows: pa.Table, shingle_words: int, threshold: Fraction):
        rows = rows.sort_by("doc_id")
        self.doc_ids = rows["doc_id"]
        self.threshold = threshold
        words = TokenizedTexts(rows["text"], SPLIT_ON_WHITESPACE)
        ngram_hashes = hash_ngrams(words.hashes, shingle_words)
        sets = []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= shingle_words:
                sorted_hashes = np.sort(
                    ngram_hashes[start : start + count - shingle_words + 1]
                )
                sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
            else:
                sets.append(
                    hash_ngrams(words.hashes[start : start + count], max(count, 1))
                )
        self.shingles = np.concatenate(sets)
        self.bounds = lengths_to_offsets([len(shingles) for shingles in sets])

    def keys(self) -> Iterator[KeyOccurrences]:
        yield KeyOccurrences(self.shingles)

    def finish(self, counts: Iterator[KeyCounts]) -> Columns:
        """Fingerprint every set, and sort those with enough shared shingles to have a match.

        Shingles unique to one document sort first and cannot match, so they are counted but not
        emitted. Among duplicates in a block, only the smallest id gets a prefix and suffix.
        """
        ids, _, totals = next(counts)
        doc_freqs = totals[ids]
        sizes = np.diff(self.bounds)
        hashes = mix64(self.shingles)
        checksums = [
            row_sums(values, self.bounds).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        shared_counts = row_sums(doc_freqs > 1, self.bounds, np.int64)
        prefixes = [None] * len(sizes)
        suffixes = [None] * len(sizes)
        seen = set()
        for row in np.flatnonzero((shared_counts >= min_overlaps) & (sizes > 0)):
            if (fingerprint := (checksums[0][row], checksums[1][row])) in seen:
                continue
            seen.add(fingerprint)
            row_slice = slice(self.bounds[row], self.bounds[row + 1])
            freq_order = np.argsort(doc_freqs[row_slice], kind="stable")[
                -shared_counts[row] :
            ]
            sorted_shingles = self.shingles[row_slice][freq_order].view(np.int64)
            prefixes[row], suffixes[row] = np.split(
                sorted_shingles, [shared_counts[row] - min_overlaps[row] + 1]
            )
        return {
            "doc_id": self.doc_ids,
            **dict(zip(_FINGERPRINT_COLUMNS, [sizes, *checksums], strict=True)),
            "prefix": prefixes,
            "suffix": suffixes,
        }
