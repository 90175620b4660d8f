"""Small test corpora. All texts are synthetic."""

import hashlib
import io
import random
import re
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne ru sa té vo zü ph an er".split()
FUNCTION_WORDS = "the of and to a in is it".split()
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    fingerprint component_id key group row bundle label start length position item part count words n_words score
    kept secrets licenses found host path features sequence_id contaminated token hits word n run stretch fault origin
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


# Null, empty, blank and very long texts, characters of every UTF-8 width, duplicate rows, and duplicate and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (
        5,
        "\ufeffÉTÉ İstanbul ΟΔΟΣ \u212a 東京 😀 a\u00a0b\u2003c\x00d\x1ce\u0301 <|endoftext|> it's  \n\n end ",
    ),
    (6, generate_prose(6, 80)),
    (6, generate_prose(6, 80)),
    (7, generate_prose(7, 60)),
    (7, generate_prose(70, 60)),
    (None, generate_prose(6, 80)),
    (None, generate_prose(8, 40)),
    (None, None),
    (-9, generate_prose(9, 40_000)),
    (2**62, "z" * 30_000),
]


def documents_df(
    spark: SparkSession, rows: list[tuple], **extra_columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows. Keyword arguments add string columns."""
    doc_ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    arrays = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    metadata_columns = {
        "lang": ["en"] * len(rows),
        "source": ["web"] * len(rows),
    } | extra_columns
    arrays |= {
        name: pa.array(values, pa.string()) for name, values in metadata_columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def normalize_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, so that results with nulls and duplicates can be compared."""
    return sorted(map(tuple, rows), key=repr)


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan of `df`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]
