"""Small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "document row group size score kept digest fingerprint rate copies host content spans words a.b".split()

_SYLLABLES = {
    "aa": "ta ko mi ra su ne lo vi".split(),
    "bb": "schl ung keit ver zü ach ein".split(),
    "cc": "eau oi ét que ain ille ç".split(),
}


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate text made of six-word sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 6]).capitalize() + "."
        for start in range(0, num_words, 6)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and IDs.

    One text appears in a third of the rows to simulate skew.
    """
    languages = list(_SYLLABLES)
    rows = [
        (n, prose(n, 20 + 7 * n, languages[n % 3]), languages[n % 3], f"s{n % 4}")
        for n in range(30)
    ]
    rows += [(100 + n, prose(99, 40), "aa", "s0") for n in range(22)]
    return rows + [
        (200, None, "aa", "s1"),
        (201, "", None, None),
        (202, " \t\n", "bb", None),
        (203, "123 !!!", "bb", "é"),
        (204, prose(1, 27, "bb").upper(), None, "S"),
        (205, "Élan vital ΩΜΕΓΑ 😀 x\x0by\x0cz", "cc", None),
        (206, prose(206, 30_000), "aa", "s2"),
        (207, "one", "aa", "s3"),
        (207, "another text under the same id", "aa", "s3"),
        (None, prose(208, 30), "aa", "s3"),
        (None, prose(99, 40), "aa", "s0"),
        rows[3],
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("spare").alias(name) for name in _CONFLICTING_COLUMNS))


def ascii_lowercase(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))
