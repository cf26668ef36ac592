"""Small test corpora. All text is synthetic, including the low-quality documents and near-duplicates."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("source", pa.string()),
        ("lang", pa.string()),
    ]
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size count bucket spans tokens node label pattern n_words failures site copy place col".split()


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, positions) -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{words[position]}x{position}y{sum(positions)}"
    return " ".join(words)


def make_arrow_table(rows) -> pa.Table:
    """Build a table from tuples of the leading ``CORPUS_SCHEMA`` fields and append ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row, strict=False)) for row in rows],
        CORPUS_SCHEMA,
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return table


def make_corpus_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows)).repartition(num_partitions)


def make_edge_case_documents() -> list[tuple]:
    """Build rows with null ids and texts, blanks, odd whitespace, long texts and words, duplicates and overlaps."""
    passage = make_random_text(1, 90)
    article = make_random_text(2, 150)
    return [
        (0, None),
        (1, ""),
        (2, " \t\n\x0b\x0c\r "),
        (3, "one"),
        (4, "ONE"),
        (5, "Two  words\n"),
        (6, "É é à b \x1c \x00 a\x00 😀 <|endoftext|> it's    x 　y 12  34\r\n\r\n z"),
        (7, article),
        (8, article),
        (9, article.upper()),
        (10, article.replace(" ", " \t\n")),
        (11, replace_words(article, [75])),
        (12, f"{make_random_text(3, 40)} {passage} {make_random_text(4, 40)}"),
        (13, f"{passage}\n{make_random_text(5, 200)}"),
        (14, f"{make_random_text(6, 30)} {passage}"),
        (
            15,
            "\n".join(
                [
                    make_random_text(7, 9),
                    "",
                    make_random_text(8, 5),
                    make_random_text(7, 9),
                    " ",
                    " ",
                    make_random_text(7, 9),
                ]
            ),
        ),
        (16, "la " * 400),
        (17, "x" * 3000),
        (18, make_random_text(9, 25_000)),
        (19, "#a *b $c %d &e |f <g> " * 5),
        (-5, make_random_text(10, 80)),
        (2**62, make_random_text(10, 80)),
        (20, make_random_text(11, 100)),
        (20, make_random_text(11, 100)),
        (None, make_random_text(12, 100)),
        (None, article),
    ]
