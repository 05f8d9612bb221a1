"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.columns import literal_table

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "version",
    "size",
    "Score",
    "kept",
    "spans",
    "rank",
    "place",
    "part",
    "key",
    "shard",
    "slot",
    "address",
    "start",
    "ids",
    "step",
    "taken",
    "toxic",
    "count",
    "n_words",
    "a.b",
)

_SYLLABLES = ("ka", "lo", "mi", "né", "ßu", "to", "ra", "修", "vel", "din", "qua", "sh")


def generate_text(rng: random.Random, num_words: int, words_per_line: int = 15) -> str:
    """Generate lines of synthetic words, biased toward short words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3, 5))))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def with_typos(rng: random.Random, text: str, num_typos: int) -> str:
    """Replace `num_typos` randomly chosen words with typo tokens."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_typos):
        words[i] = f"typo{rng.getrandbits(30)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms_and_marks(text: str | None) -> list[str]:
    word_chars = r"0-9A-Za-z\x80-\U0010ffff"
    return re.findall(rf"[{word_chars}]+|[^{word_chars}\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(long_text_words: int = 25_000) -> list[tuple]:
    """Copies, near copies and shared passages, beside nulls, blanks, repeats and a long text."""
    rng = random.Random(5)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, long_text_words)
    texts = [generate_text(rng, rng.randrange(1, 200)) for _ in range(20)]
    texts += [original] * 4 + [
        with_typos(rng, original, num_typos) for num_typos in (1, 2, 3, 4, 5, 9, 30)
    ]
    texts += [
        f"{generate_text(rng, 40)} {passage} {generate_text(rng, 40)}"
        for _ in range(15)
    ]
    texts += [
        f"{long_text}\n{passage}\n{long_text[len(long_text) // 3 :][:900]}",
        "x" * 70_000,
        "ab " * 400,
    ]
    texts += [
        None,
        None,
        "",
        " \n\t\v\f\r",
        "One two",
        "one  TWO",
        "É",
        "é",
        "\x00",
        "a b <|> #",
    ]
    texts += ["same\nsame\n \n \nsame\r\nother same\n"]
    ids = rng.sample([-(2**62), 2**62, *range(-9, len(texts) * 3, 3)], len(texts))
    sources = rng.choices(("web", "web", "Books", "é", None), k=len(texts))
    rows = list(zip(ids, texts, sources))
    rows += [rows[0], rows[0], rows[21], (rows[1][0], generate_text(rng, 80), "web")]
    rows += [
        (None, original, "web"),
        (None, generate_text(rng, 90), None),
        (None, None, None),
    ]
    return rng.sample(rows, len(rows))


def sorted_distinct_docs(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct (doc_id, text) pairs sorted by ID, nulls last."""
    return sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    )


def make_rows_with_ids(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with sequential IDs starting at 0."""
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each of `CONFLICTING_COLUMN_NAMES`."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return literal_table(spark, rows, SCHEMA).select("*", *extra_columns).coalesce(2)


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Append the extra column values that `table` adds to each row."""
    return [(*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for row in rows]
