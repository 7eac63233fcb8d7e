"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter

SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CLASHING_NAMES = (
    "anchor block bucket chunks component_id count document fingerprint firsts held_out kept key lang_pred length "
    "n_words offset piece position role row score sequence_id start variant _key _row _salt"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_text(seed, n_words, vocabulary=5000):
    """Generate a text of random words, some containing uppercase or multibyte characters."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéW語𝔘'[word_id % 5]}{word_id}"
        for word_id in rng.choices(range(vocabulary), k=n_words)
    )


def make_overlapping_docs(seed, n_docs=40, vocabulary=30):
    """Generate documents with shuffled IDs and overlapping spans duplicated within and across documents."""
    rng = random.Random(seed)
    texts = [random_text(seed, 60, vocabulary)]
    for _ in range(n_docs - 1):
        text = ""
        for _ in range(rng.randrange(5)):
            source = rng.choice(
                [*texts, text, text, random_text(rng.random(), 40, vocabulary)]
            )
            start = rng.randrange(len(source) + 1)
            text += source[start : start + rng.randrange(300)] + rng.choice(
                ["", " ", "\n", " \t"]
            )
            text += random_text(rng.random(), rng.randrange(6), vocabulary)
        texts.append(text)
    return list(zip(rng.sample(range(-5, 3 * n_docs), n_docs), texts))


def edge_case_texts():
    """Return edge-case rows: null, blanks, single characters, Unicode spaces, a very long word and repetitive text."""
    texts = [
        None,
        "",
        " \t\n\r\v\f",
        "x",
        "\x00",
        "a\xa0b\u2003c\x85d",
        "é" * 3000,
        "la " * 400,
        "a b\n" * 90,
    ]
    return list(enumerate(texts, 1000))


def create_df(spark, rows, schema=SCHEMA):
    """Create a DataFrame coalesced to three partitions, with extra columns that collide with internal column names."""
    extra_columns = [f"'extra' AS {name}" for name in CLASHING_NAMES]
    return (
        spark.createDataFrame(rows, schema).coalesce(3).selectExpr("*", *extra_columns)
    )


def row_multiset(df, *columns):
    """Collect the selected columns into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
