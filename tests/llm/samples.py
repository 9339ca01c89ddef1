"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from itertools import product

from pyspark.sql import functions as F

_SYLLABLES = "ba do fi gu ka lo mi nu pe ra so ti vé zü".split()
WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc variant row bucket component hit rank spans cut copy fit rating freq a.b".split()


def random_text(seed, n_words):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame of `(doc_id, text)` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_and_check_passthrough(result_df):
    """Collect the rows, asserting unique column names and unchanged passthrough columns."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows
