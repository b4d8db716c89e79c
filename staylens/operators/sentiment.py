"""Score the sentiment of a text column using a lexicon table and a table of modifier words."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    max_by,
    pmod,
    sha2,
    struct,
)

from staylens.functions.evaluation import collection_literal
from staylens.functions.sentiment import (
    IDIOMS,
    Lookup,
    extract_candidate_words,
    compound_score,
    sentiment_label,
)
from staylens.operators.conform import union_sources
from staylens.operators.joins import lookup_join
from staylens.operators.snapshots import latest_by
from staylens.schemas import quoted_col
from staylens.session import materialise

# A vocabulary up to this size (a few megabytes) is sent to executors as a query plan literal.
MAX_INLINE_WORDS = 50_000

# Spark map lookups are linear scans, so the words are hashed into many small maps.
_NUM_BUCKETS = 2_048


def get_lexicon_valences(lexicon: DataFrame) -> DataFrame:
    """Return one ``valence`` per ``token``, keeping the last line for duplicate tokens."""
    return latest_by(lexicon, "token", order="line_no").select("token", "valence")


def collect_idiom_valences(idioms: DataFrame, limit: int = 10_000) -> dict[str, float]:
    """Collect a ``phrase, valence`` table into the mapping that ``SentimentScorer`` expects."""
    rows = idioms.select("phrase", "valence").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} idioms")
    return dict(rows)


class SentimentScorer:
    """Adds a ``compound`` score and a ``sentiments`` label to rows of text.

    With a typical vocabulary size, scoring is a projection, so there is no shuffle and no key
    skew. A vocabulary larger than ``inline_words`` is joined to the tokenised text instead, with
    the same result. ``idioms`` maps fixed phrases to their valence and is used only when
    ``special_cases`` is enabled.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        modifiers: DataFrame,
        *,
        special_cases: bool = False,
        idioms: Mapping[str, float] = IDIOMS,
        inline_words: int = MAX_INLINE_WORDS,
    ) -> None:
        valence = max_by("valence", "line_no")
        kind = F.max("kind")
        entry = struct(valence.alias("valence"), kind.alias("kind"))
        self._idioms = idioms if special_cases else None
        self._vocabulary = (
            union_sources([lexicon, modifiers])
            .groupBy("token")
            .agg(entry.alias("entry"))
        )
        self._inline_lookup = _inline_lookup(self._vocabulary, inline_words)
        self._expressions: dict[str, Column] = {}

    def score(self, df: DataFrame, text_column: str = "comments") -> DataFrame:
        if self._inline_lookup:
            scored_df = df.withColumn("compound", self._inline_score(text_column))
        else:
            scored_df = self._score_by_join(df, text_column)
        return scored_df.withColumn("sentiments", sentiment_label(col("compound")))

    def label(self, df: DataFrame, text_column: str = "comments") -> DataFrame:
        """Add the ``sentiments`` label without the ``compound`` score."""
        return self.score(df, text_column).drop("compound")

    def _inline_score(self, text_column: str) -> Column:
        """Return a column's score expression. It is large, so it is cached across micro-batches."""
        if text_column not in self._expressions:
            self._expressions[text_column] = compound_score(
                quoted_col(text_column), self._inline_lookup, self._idioms
            )
        return self._expressions[text_column]

    def _score_by_join(self, df: DataFrame, text_column: str) -> DataFrame:
        """Score each text against a joined map holding only its own words' vocabulary entries.

        The input rows are materialised once and wrapped in a struct to avoid name collisions with
        the intermediate columns.
        """
        text_key = sha2(quoted_col(text_column), 256).alias("text_key")
        keyed_df = materialise(df.select(struct("*").alias("row"), text_key))
        text = col("row")[text_column]
        entries_df = materialise(
            keyed_df.select(
                "text_key", explode(extract_candidate_words(text)).alias("token")
            )
            .distinct()
            .join(self._vocabulary, "token")
            .groupBy("text_key")
            .agg(
                map_from_entries(collect_list(struct("token", "entry"))).alias("words")
            )
        )
        compound = compound_score(text, lambda word: col("words")[word], self._idioms)
        joined_df = lookup_join(keyed_df, entries_df, "text_key", "left")
        scored_row = col("row").withField("compound", compound).alias("scored")
        return joined_df.select(scored_row).select("scored.*")


def _inline_lookup(vocabulary: DataFrame, max_words: int) -> Lookup | None:
    """Build a constant-time lookup on a literal, or return None if the vocabulary is too large."""
    rows = vocabulary.withColumn("bucket", _hash_bucket(col("token"))).take(
        max_words + 1
    )
    if len(rows) > max_words:
        return None
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for token, entry, bucket in rows:
        buckets[bucket][token] = entry.asDict()
    hash_table = collection_literal(
        buckets, "array<map<string, struct<valence: double, kind: string>>>"
    )
    return lambda word: hash_table[_hash_bucket(word)][word]


def _hash_bucket(word: Column) -> Column:
    return pmod(F.hash(word), lit(_NUM_BUCKETS))
