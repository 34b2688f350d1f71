"""Builders for small test corpora. All texts, names and credentials are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row_key words node block rank key place start end spans count features content metadata "
    "opinions host template size lowered _once _slice _aside_0 odd.name"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental repeated phrases."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at `positions` in `text` with `word`."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in `text`."""
    return (text or "").encode().lower().decode()


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` pairs."""
    records = [
        (doc_id, text, "en", "web", text and len(text) or 0) for doc_id, text in rows
    ]
    return spark.createDataFrame(records, SCHEMA)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, duplicate rows and IDs, and empty, blank, long and Unicode text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (9004, random_text(9004, 60_000)),
        (9005, random_text(9005, 60)),
        (9005, random_text(9005, 60)),
        (9006, random_text(9006, 60)),
        (9006, random_text(9007, 60)),
        (None, random_text(9008, 60)),
        (None, None),
        (9009, "ÉCLAIR \U0001f600 a b \x00 K"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows: list) -> bool:
    """Return whether `rows` is non-empty and the `with_clashing_columns` values are unchanged."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_COLUMNS
    )


def read_sample_table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))
