"""Lexicon- and rule-based sentiment scoring as a single column expression.

The rules and constants are those of Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model
for Sentiment Analysis of Social Media Text", ICWSM 2014. Each lexicon word starts at its valence;
all-caps emphasis and preceding degree modifiers adjust its magnitude, negations flip its sign, and
"but" shifts weight to the words after it. The sum is amplified by punctuation and normalised to
the range -1..1.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    signum,
    sqrt,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from staylens.functions.evaluation import collection_literal, let
from staylens.schemas import NEGATIVE, NEUTRAL, POSITIVE

# Maps a lower-case word to a struct of its lexicon ``valence`` and its modifier ``kind``, or null.
Lookup = Callable[[Column], Column]

BOOSTER = "booster"
DAMPENER = "dampener"
NEGATION = "negation"

# VADER rule weights.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_STEP, MANY_QUESTIONS = 0.18, 0.96
NEVER_SO_NEAR, NEVER_SO_FAR = 1.5, 1.25
NORMALISATION_ALPHA = 15
LABEL_THRESHOLD = 0.05

# VADER idioms. An idiom's valence overrides that of a word inside or just after it.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}

# VADER bigram dampeners.
DAMPENER_PHRASES = ("kind of", "sort of", "just enough")

_ASCII_PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
_ZERO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _TokenContext:
    """A token's position in a parsed text. Offsets are relative; out-of-range lookups are null."""

    text: Column
    index: Column

    def _get(self, field: str, offset: int) -> Column:
        return get(self.text[field], self.index + offset if offset else self.index)

    def word(self, offset: int = 0) -> Column:
        return self._get("words", offset)

    def phrase(self, first: int, last: int) -> Column:
        next_words = (
            concat(lit(" "), self.word(offset)) for offset in range(first + 1, last + 1)
        )
        return concat(self.word(first), *next_words)

    def valence(self, offset: int = 0) -> Column:
        return self._get("entries", offset)["valence"]

    def kind(self, offset: int) -> Column:
        return self._get("entries", offset)["kind"]

    def degree(self, offset: int) -> Column:
        """Return 1 for a booster, -1 for a dampener and 0 otherwise."""
        kind = self.kind(offset)
        return when(kind == BOOSTER, 1.0).when(kind == DAMPENER, -1.0).otherwise(0.0)

    def shout(self, offset: int = 0) -> Column:
        """Return the increment for an all-caps token, or 0 if the whole text is in all caps."""
        is_emphasised = self.text["mixed_case"] & _is_all_caps(
            self._get("tokens", offset)
        )
        return when(is_emphasised, ALL_CAPS_INCREMENT).otherwise(0.0)

    def contrast(self) -> Column:
        but_index = self.text["first_but"]
        return (
            when(self.index < but_index, BEFORE_BUT)
            .when(self.index > but_index, AFTER_BUT)
            .otherwise(1.0)
        )


def compound_score(
    text: Column, lookup: Lookup, idioms: Mapping[str, float] | None = None
) -> Column:
    """Return a sentiment score from -1 to 1, rounded to four decimals; 0 for null or empty text.

    Passing ``idioms`` enables the special-case rules; otherwise only the basic rules apply.
    """
    valence_fn = (
        _basic_valence
        if idioms is None
        else partial(_valence_with_special_cases, idioms=idioms)
    )

    def sum_valences(parsed: Column) -> Column:
        def score_token(entry: Column, index: Column) -> Column:
            context = _TokenContext(parsed, index)
            is_sentiment_word = entry["valence"].isNotNull() & entry["kind"].isNull()
            return when(
                is_sentiment_word, valence_fn(context) * context.contrast()
            ).otherwise(0.0)

        return aggregate(
            transform(parsed["entries"], score_token), lit(0.0), lambda acc, x: acc + x
        )

    def normalise(raw_score: Column) -> Column:
        amplified = raw_score + when(
            F.abs(raw_score) > _ZERO_TOLERANCE,
            signum(raw_score) * _punctuation_emphasis(text),
        )
        return let(
            coalesce(amplified, lit(0.0)),
            lambda s: s / sqrt(s * s + NORMALISATION_ALPHA),
        )

    return F.round(let(_with_parsed_text(text, lookup, sum_valences), normalise), 4)


def sentiment_label(compound: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Label a score ``positive`` (>= threshold), ``negative`` (<= -threshold) or ``neutral``."""
    polarity = when(compound >= threshold, POSITIVE).when(
        compound <= -threshold, NEGATIVE
    )
    return polarity.otherwise(NEUTRAL)


def extract_candidate_words(text: Column) -> Column:
    """Return the distinct words that may be looked up when scoring the text."""
    variants = transform(
        _split_on_whitespace(text),
        lambda piece: array(lower(piece), lower(_strip_punctuation(piece))),
    )
    return array_distinct(flatten(variants))


def _basic_valence(spot: _TokenContext) -> Column:
    sign = signum(spot.valence())
    valence = spot.valence() + sign * spot.shout()
    for distance, decay in enumerate(BOOSTER_DECAY, start=1):
        valence = valence + sign * spot.degree(-distance) * (BOOSTER_INCREMENT * decay)
    for distance in range(1, len(BOOSTER_DECAY) + 1):
        valence = valence * when(
            spot.kind(-distance) == NEGATION, NEGATION_FACTOR
        ).otherwise(1.0)
    return valence


def _valence_with_special_cases(
    spot: _TokenContext, idioms: Mapping[str, float]
) -> Column:
    """Compute a token's valence with the full rule set, applying the three preceding words in turn.

    In addition to the basic rules: all-caps degree modifiers are stronger, any "n't" negates,
    "never so" intensifies instead of negating, "least" negates except in "at least" and "very
    least", "kind" in "kind of" is a dampener rather than a positive word, idioms have their own
    valences, and words that have a valence do not act as modifiers.
    """
    sign = signum(spot.valence())
    valence = spot.valence() + sign * spot.shout()
    for distance, decay in enumerate(BOOSTER_DECAY, start=1):
        can_modify = spot.valence(-distance).isNull()
        increment = when(
            can_modify,
            spot.degree(-distance) * (BOOSTER_INCREMENT + spot.shout(-distance)),
        )
        factor = when(
            can_modify
            & (
                (spot.kind(-distance) == NEGATION)
                | spot.word(-distance).contains("n't")
            ),
            NEGATION_FACTOR,
        )
        if distance > 1:
            bigram = spot.phrase(-distance, 1 - distance)
            increment = when(
                bigram.isin(*DAMPENER_PHRASES), -BOOSTER_INCREMENT
            ).otherwise(increment)
            never_so_factor = NEVER_SO_NEAR if distance == 2 else NEVER_SO_FAR
            factor = when(
                bigram.isin("never so", "never this"), never_so_factor
            ).otherwise(factor)
        valence = (valence + sign * coalesce(increment, lit(0.0)) * decay) * coalesce(
            factor, lit(1.0)
        )

    idiom_valences = collection_literal(dict(idioms), "map<string, double>")
    spans = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
    valence = coalesce(*[idiom_valences[spot.phrase(*span)] for span in spans], valence)

    is_least_exception = coalesce(spot.word(-2).isin("at", "very"), lit(False))
    least_factor = when(
        (spot.word(-1) == "least") & ~is_least_exception, NEGATION_FACTOR
    ).otherwise(1.0)
    return when(spot.phrase(0, 1).isin(*DAMPENER_PHRASES), 0.0).otherwise(
        valence * least_factor
    )


def _with_parsed_text(
    text: Column, lookup: Lookup, body: Callable[[Column], Column]
) -> Column:
    """Tokenize the text and call ``body`` with the parsed struct.

    The struct holds the tokens, their lower-case forms and lexicon entries, a mixed-case flag and
    the index of the first "but". Returning it instead would make Spark copy all of its arrays.
    """

    def build_struct(tokens: Column, words: Column) -> Column:
        first_but = let(
            array_position(words, "but"), lambda pos: when(pos > 0, pos - 1)
        )
        return struct(
            tokens.alias("tokens"),
            words.alias("words"),
            transform(words, lambda word: lookup(word)).alias("entries"),
            exists(tokens, lambda token: ~_is_all_caps(token)).alias("mixed_case"),
            first_but.alias("first_but"),
        )

    def apply_body(tokens: Column) -> Column:
        words = transform(tokens, lambda token: lower(token))
        return let(
            words, lambda lowercased: let(build_struct(tokens, lowercased), body)
        )

    return let(_tokenize(text, lookup), apply_body)


def _tokenize(text: Column, lookup: Lookup) -> Column:
    """Split on whitespace and strip leading and trailing punctuation, preserving emoticons."""

    def select_token(piece: Column, stripped: Column) -> Column:
        keep_original = (stripped == piece) | lookup(lower(piece))[
            "valence"
        ].isNotNull()
        return when(keep_original, piece).otherwise(stripped)

    tokens = let(
        _split_on_whitespace(text),
        lambda raw: zip_with(raw, transform(raw, _strip_punctuation), select_token),
    )
    return F.filter(tokens, lambda token: length(token) > 1)


def _split_on_whitespace(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S\S+"), 0)


def _strip_punctuation(piece: Column) -> Column:
    return trim(piece, lit(_ASCII_PUNCTUATION))


def _is_all_caps(token: Column) -> Column:
    return ~token.rlike(r"\p{Ll}") & token.rlike(r"\p{Lu}")


def _punctuation_emphasis(text: Column) -> Column:
    def count_occurrences(char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    def score_question_marks(count: Column) -> Column:
        emphasis = when(count > 3, MANY_QUESTIONS).when(
            count > 1, count * QUESTION_STEP
        )
        return emphasis.otherwise(0.0)

    exclamation_emphasis = (
        least(count_occurrences("!"), lit(MAX_EXCLAMATIONS)) * EXCLAMATION_STEP
    )
    return exclamation_emphasis + let(count_occurrences("?"), score_question_marks)
