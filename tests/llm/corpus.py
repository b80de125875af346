"""Builders for small test corpora. All text is synthetic."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key kept rate copies document text_hash score shard node size words block digest"

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "1234 ... !!"),
    (905, "Ünï\x00cödé \N{NO-BREAK SPACE}字 \U0001f600 \N{LOWER ONE EIGHTH BLOCK}x"),
    (906, "one row that comes twice"),
    (906, "one row that comes twice"),
    (None, "a row without an id"),
]


def make_documents_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    docs = make_df(spark, schema, rows).repartition(3)
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS.split(), "a.b"])
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    """Generate `num_words` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
