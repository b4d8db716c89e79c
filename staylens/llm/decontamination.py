"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A text span that meets the containment threshold must include one of the first few shingles, so
only that prefix is joined with the documents. Length and position filters then leave a few
window-sized candidate spans, on which containment is verified exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    xxhash64,
)

from staylens.llm.arrays import value_counts
from staylens.llm.bloom import broadcast_bloom_filter
from staylens.llm.runtime import Columns, map_chunks, stored, to_valid_utf8
from staylens.llm.words import SPLIT_ON_PUNCTUATION, TokenizedTexts, hash_ngrams

_CANDIDATE_SCHEMA = (
    "doc_id long, row_key long, n_words long, shingle long, position int, "
    "context_start int, context binary, context_shingles array<long>"
)


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Find the words in each row of ``docs`` that match a window of ``benchmark (item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A window is ``window_words`` (default 10) consecutive words of an item, or all words of a
    shorter item. By default it must match verbatim. If ``containment`` is set, any window-sized
    span containing at least that fraction of the window's shingles is a hit, which also detects
    lightly edited passages. A shingle is ``shingle_words`` (default 3) consecutive words.

    Returns ``doc_id, n_words, hit_words`` (zero-based positions, ascending), ``item_ids``
    (distinct, ascending) and ``contaminated``. Null and wordless texts have no words and no
    windows. An item with a null id produces hits but is not listed. A null ``doc_id`` is passed
    through, and duplicate rows each get a result. An empty benchmark flags no documents.
    """
    return _compute_contamination(docs, benchmark, **options).drop("row_key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns.

    Each row is evaluated on its own text, even if its ``doc_id`` is null or duplicated.
    """
    results = _compute_contamination(docs, benchmark, **options)
    flagged = stored(results.filter("contaminated").select("doc_id", "row_key"))
    join_condition = docs["doc_id"].eqNullSafe(flagged["doc_id"]) & (
        _row_key(docs) == flagged["row_key"]
    )
    return docs.join(flagged, join_condition, "left_anti")


def _row_key(docs: DataFrame) -> Column:
    return xxhash64(docs["doc_id"], docs["text"])


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float | None = None,
) -> DataFrame:
    if containment is not None and not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    shingle_words = min(shingle_words, window_words)
    docs = docs.select(
        col("doc_id").cast("long"), "text", _row_key(docs).alias("row_key")
    )
    windows = stored(_build_item_windows(benchmark, window_words, shingle_words))
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    prefixes = stored(
        _select_prefix_shingles(docs, windows, widths, containment or 1.0)
    )
    scanned = stored(
        _scan_for_candidates(docs, prefixes, widths, window_words, shingle_words)
    )

    candidates = scanned.filter(col("shingle").isNotNull())
    hits = _verified(candidates.join(prefixes, "shingle"), verbatim=containment is None)
    hit_positions = flatten(collect_set(sequence("start", col("stop") - 1)))
    hits_by_doc = (
        hits.join(windows.select("phrase", "item_id"), "phrase")
        .groupBy(col("doc_id").alias("hit_id"), col("row_key").alias("hit_key"))
        .agg(
            sort_array(array_distinct(hit_positions)).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("hit_id")) & (
        col("row_key") == col("hit_key")
    )
    return (
        scanned.filter(col("shingle").isNull())
        .join(hits_by_doc, join_condition, "left")
        .select(
            "doc_id",
            "row_key",
            "n_words",
            coalesce("hit_words", array()).alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("hit_key").isNotNull().alias("contaminated"),
        )
    )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return ``item_id, phrase, length, width, shingles`` for each distinct window of each item."""

    def tokenize_items(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"], SPLIT_ON_PUNCTUATION)
        non_empty_rows = np.flatnonzero(words.counts)
        spans = list(
            zip(
                words.bounds[non_empty_rows],
                words.bounds[non_empty_rows + 1],
                strict=True,
            )
        )
        return {
            "item_id": chunk["item_id"].take(non_empty_rows),
            "words": [words.passage(*span).decode().split(" ") for span in spans],
            "shingles": [
                hash_ngrams(
                    words.hashes[start:stop], min(shingle_words, stop - start)
                ).view("i8")
                for start, stop in spans
            ],
        }

    items = benchmark.select("item_id", to_valid_utf8())
    id_type = items.schema["item_id"].dataType.simpleString()
    length = least(size("words"), lit(window_words))
    width = least(size("words"), lit(shingle_words))
    return (
        map_chunks(
            items,
            tokenize_items,
            f"item_id {id_type}, words array<string>, shingles array<long>",
        )
        .withColumn("first", explode(sequence(lit(1), size("words") - length + 1)))
        .select(
            "item_id",
            array_join(F.slice("words", col("first"), length), " ").alias("phrase"),
            length.alias("length"),
            width.alias("width"),
            F.slice("shingles", col("first"), length - width + 1).alias("shingles"),
        )
        .distinct()
    )


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, widths: list[int], containment: float
) -> DataFrame:
    """Select each window's rarest shingles: one more than a matching span is allowed to miss."""
    window_shingles = (
        windows.drop("item_id")
        .distinct()
        .withColumn("members", array_distinct("shingles"))
        .withColumn("shingle", explode("members"))
    )
    bloom_filter = broadcast_bloom_filter(
        windows.select(explode("shingles").alias("shingle")), "shingle"
    )

    def count_shingles(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"], SPLIT_ON_PUNCTUATION)
        candidate_hashes = [np.zeros(0, np.uint64)]
        for width in widths:
            hashes, _ = words.shingles(width)
            candidate_hashes.append(hashes[bloom_filter.value.candidates(hashes)])
        shingles, occurrences = value_counts(np.concatenate(candidate_hashes))
        return {"shingle": shingles.view(np.int64), "occurrences": occurrences}

    shingle_counts = (
        map_chunks(
            docs.select("text"), count_shingles, "shingle long, occurrences long"
        )
        .groupBy("shingle")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    rarest_first = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("occurrences"), "shingle"
    )
    return (
        window_shingles.join(stored(shingle_counts), "shingle", "left")
        .withColumn("needed", ceil(size("members") * containment * (1 - 1e-12)))
        .withColumn("rank", row_number().over(rarest_first))
        .filter(col("rank") <= size("members") - col("needed") + 1)
        .withColumn(
            "offset", array_position("shingles", col("shingle")).cast("int") - 1
        )
        .select("shingle", "offset", "phrase", "length", "width", "members", "needed")
    )


def _scan_for_candidates(
    docs: DataFrame,
    prefixes: DataFrame,
    widths: list[int],
    window_words: int,
    shingle_words: int,
) -> DataFrame:
    """Emit one row per document with a null shingle, plus one per candidate prefix shingle in it.

    Candidate rows include the surrounding words that a window could cover, which avoids
    shuffling the full text.
    """
    bloom_filter = broadcast_bloom_filter(prefixes, "shingle")

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(chunk["text"], SPLIT_ON_PUNCTUATION)
        records = [(row, None, None, None, None, None) for row in range(len(chunk))]
        for width in widths:
            radius = window_words - width if width == shingle_words else 0
            hashes = hash_ngrams(words.hashes, width)
            signed_hashes = hashes.view(np.int64)
            positions = bloom_filter.value.candidates(hashes)
            rows = np.searchsorted(words.bounds, positions, "right") - 1
            for pos, row in zip(positions.tolist(), rows.tolist(), strict=True):
                start, stop = words.bounds[row : row + 2].tolist()
                if pos + width <= stop:
                    first = max(pos - radius, start)
                    last = min(pos + radius, stop - width)
                    context = (
                        words.passage(first, last + width),
                        signed_hashes[first : last + 1],
                    )
                    records.append(
                        (row, signed_hashes[pos], pos - start, first - start, *context)
                    )
        rows, *columns = map(list, zip(*records, strict=True))
        column_names = (
            "shingle",
            "position",
            "context_start",
            "context",
            "context_shingles",
        )
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "row_key": chunk["row_key"].take(rows),
            "n_words": words.counts[rows],
            **dict(zip(column_names, columns, strict=True)),
        }

    return map_chunks(docs, scan_chunk, _CANDIDATE_SCHEMA)


def _verified(candidates: DataFrame, verbatim: bool) -> DataFrame:
    """Return the ``[start, stop)`` spans around each candidate shingle that match its window."""
    position = col("position")
    width = col("width")
    span_length = least("length", "n_words").cast("int")
    min_start = greatest(position + width - span_length, lit(0))
    max_start = least(position, col("n_words").cast("int") - span_length)
    if verbatim:
        aligned_start = position - col("offset")
        min_start = greatest(min_start, aligned_start)
        max_start = least(max_start, aligned_start)
    is_long_enough = span_length - width + 1 >= col("needed")

    slice_start = col("start") - col("context_start") + 1
    overlap = array_intersect(
        F.slice("context_shingles", slice_start, span_length - width + 1), "members"
    )
    is_match = size(overlap) >= col("needed")
    if verbatim:
        span_words = F.slice(
            split(col("context").cast("string"), " "), slice_start, span_length
        )
        is_match &= array_join(span_words, " ") == col("phrase")
    return (
        candidates.filter(is_long_enough & (min_start <= max_start))
        .withColumn("start", explode(sequence(min_start, max_start)))
        .filter(is_match)
        .select(
            "doc_id",
            "row_key",
            "phrase",
            "start",
            (col("start") + span_length).alias("stop"),
        )
    )
