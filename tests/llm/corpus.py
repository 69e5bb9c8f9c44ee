"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb

from tests.helpers import assert_same_rows, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉCOLE école\u00a0x\u2028y 😀",
    "1 2 3",
    "\x00",
]

# Column names the operators use internally, added to inputs to test for collisions.
CONFLICTING_COLUMN_NAMES = """
    row row_key n_words size weight target copies draw fingerprint line_hash owner stack position serial label score
    contaminated earlier leader count host path piece bytes digest
""".split()


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioulmnrs")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def make_documents_df(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns from `(doc_id, text[, lang[, source]])` rows."""
    df = make_df(spark, "doc_id bigint, text string, lang string, source string", rows)
    return with_conflicting_columns(
        df.selectExpr("*", "bigint(length(text)) AS n_chars").repartition(3)
    )


def assert_matches_sql_statement(result_df, data_dir, table_name, query):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = conn.sql(query)
        assert result_df.columns == list(expected.columns)
        rows = expected.fetchall()
    assert rows
    assert_same_rows(result_df, rows)
