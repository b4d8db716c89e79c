"""Read word lists from Parquet or TSV, the format in which sentiment lexicons are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split

from staylens.functions.sentiment import BOOSTER, DAMPENER, NEGATION
from staylens.session import create_local_df

# The English degree modifiers and negations published with the scoring rules.
ENGLISH_MODIFIERS = {
    BOOSTER: """
        absolutely amazingly awfully completely considerably decidedly deeply effing enormously
        entirely especially exceptionally extremely fabulously flippin flipping frickin fricking
        friggin frigging fucking fully greatly hella highly hugely incredibly intensely majorly
        more most particularly purely quite really remarkably so substantially thoroughly totally
        tremendously uber unbelievably unusually utterly very
    """,
    DAMPENER: """
        almost barely hardly kind-of kinda kindof less little marginally occasionally partly
        scarcely slightly somewhat sort-of sorta sortof
    """,
    NEGATION: """
        ain't aint aren't arent can't cannot cant couldn't couldnt daren't darent despite didn't
        didnt doesn't doesnt don't dont hadn't hadnt hasn't hasnt haven't havent isn't isnt
        mightn't mightnt mustn't mustnt needn't neednt neither never none nope nor not nothing
        nowhere oughtn't oughtnt rarely seldom shan't shant shouldn't shouldnt uh-uh uhuh wasn't
        wasnt weren't werent without won't wont wouldn't wouldnt
    """,
}


def get_english_modifiers(spark: SparkSession) -> DataFrame:
    """Return default ``token`` and ``kind`` rows for callers without their own modifier list."""
    rows = [
        (token, kind)
        for kind, tokens in ENGLISH_MODIFIERS.items()
        for token in tokens.split()
    ]
    return create_local_df(spark, rows, "token string, kind string")


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no``, ``token`` and ``valence`` from Parquet or from a token/valence TSV file.

    Additional fields on a line, such as the individual human ratings, are ignored.
    """
    if _is_parquet(path):
        return spark.read.parquet(path).select("line_no", "token", "valence")
    valence = col("value").cast("double").alias("valence")
    return _read_token_lines(spark, path).select("line_no", "token", valence)


def read_modifiers(spark: SparkSession, path: str) -> DataFrame:
    """Read ``token`` and ``kind`` from Parquet or from a token/kind TSV file.

    The kind is ``booster``, ``dampener`` or ``negation``.
    """
    if _is_parquet(path):
        return spark.read.parquet(path).select("token", "kind")
    return _read_token_lines(spark, path).select("token", col("value").alias("kind"))


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_token_lines(spark: SparkSession, path: str) -> DataFrame:
    # Word lists are small, so read the whole file as one value to preserve line order.
    lines_df = spark.read.text(path, wholetext=True).select(
        posexplode(split("value", r"\r?\n")).alias("line_no", "line")
    )
    fields = split("line", "\t")
    return lines_df.filter(col("line").contains("\t")).select(
        col("line_no").cast("bigint"),
        fields[0].alias("token"),
        fields[1].alias("value"),
    )
