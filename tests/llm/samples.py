"""Small synthetic corpora for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row row_key result results key high low common node label cell piece rank tie place repeat size copies
    score strength spans n_words n_lines n_hit directory own license earlier _salt _bucket""".split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ta ke ri mo na su le pi do va"
) -> str:
    """Generate sentences of random synthetic words, eight words per line."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def make_edge_case_docs(first_id: int = 1000) -> list[tuple]:
    """Build documents with null, empty, blank, non-alphabetic, Unicode and huge texts, a null ID and a duplicate row."""
    rng = Random(0)
    duplicate_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \t\n\r\n",
        "\n",
        "12 ?",
        "É é İ\x1c𝔘\x00 x",
        "x" * 1_200_000,
        generate_text(rng, 60_000),
    ]
    return [
        *enumerate(texts, first_id),
        (None, generate_text(rng, 30)),
        (-first_id, duplicate_text),
        (-first_id, duplicate_text),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `a.b` and columns whose names collide with the operators' own. Their sentinel value "mine" must be preserved."""
    extra_columns = [
        name for name in [*CONFLICTING_COLUMNS, "a.b"] if name not in df.columns
    ]
    return df.select("*", *[lit("mine").alias(name) for name in extra_columns])


def documents(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCS_SCHEMA, docs))


def assert_columns_preserved(rows: list[dict], *overwritten_columns: str) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in overwritten_columns
    )


def fields(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]
