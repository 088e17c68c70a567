"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "rows",
    "copies",
    "size",
    "hash",
    "count",
    "ticket",
    "words",
    "a.b",
]
COMMON_WORDS = "the of and to in a is that it was for on with as by".split()
SYLLABLES = "ka lo mi ren tu sa vel or in dé stra ne po ul ber".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences with the word statistics of natural text."""
    rng = random.Random(seed)
    words = []
    starts_sentence = True
    for _ in range(num_words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word
        word = word.capitalize() if starts_sentence else word
        starts_sentence = rng.random() < 0.09
        words.append(word + ("." if starts_sentence else "," * (rng.random() < 0.06)))
    return " ".join(words)


def create_df(spark, rows, schema: pa.Schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def documents(spark, rows):
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows."""
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long texts, and a duplicate row and ID."""
    return [
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n", "b"),
        (5, generate_text(5, 60_000), "b"),
        (6, generate_text(6), None),
        (6, generate_text(7), "b"),
        (None, generate_text(8), "a"),
        (-9, "Ünï 😀 \x00 x", "é"),
    ]


def make_skewed_docs(spark, num_rows: int):
    """Create documents in 16 partitions, where 75% of the rows are duplicates with a null ID."""
    return spark.range(num_rows, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, NULL) AS doc_id", "'some words' AS text", "'a' AS source"
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
