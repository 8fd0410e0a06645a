"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = (
    "ka lo mi ra te su né vo bi da fu ge ho ji ly pe qua ri so tü wa xe yo zu".split()
)
# Names that the operators use for their intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "doc version bytes id group block count size weight draw copies copy epochs move old new file edit lines leaf "
    "rewritten score kept toxic fold words start edges row planned_source listed_file node parent depth tokens range "
    "high low label features whitened deviation shard slot place path stray class family"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def replace_random_words(rng: random.Random, text: str, replacement_count: int) -> str:
    """Return the text with ``replacement_count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), replacement_count):
        tokens[index] = generate_text(rng, 1)
    return " ".join(tokens)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank, very short and very long texts, duplicate rows, and duplicate and null ids."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    other_text = generate_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One  TWO",
        "one two",
        "a\x00b  É é 😀",
        "x" * 3000,
    ]
    texts += [generate_text(rng, 40_000), duplicate_text, other_text]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-2],
        (rows[-1][0], generate_text(rng, 60)),
        (None, other_text),
        (None, generate_text(rng, 60)),
    ]


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``COLLIDING_COLUMN_NAMES``."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    assert set(result_df.select(COLLIDING_COLUMN_NAMES).distinct().collect()) <= {
        tuple(COLLIDING_COLUMN_NAMES)
    }
