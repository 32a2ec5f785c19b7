"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
import re

from pyspark.sql.functions import lit

from actigrid.llm.queries import DOCUMENTS_SCHEMA
from actigrid.sources.readers import create_literal_table

SYLLABLES = "an be ci do el fa gu ha in jo ka le mi no or pu ra se ti un".split()

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "row key digest node group parent leader load bucket queue ticket amount cell ahead total "
    "point sector first length words word hash weight place start band block gram value count "
    "signals recurring chunk copy document draw vote_0 kept_0 odd.name odd`name "
    "tie range serial weighed own least vector width added"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def prose(seed, n_words=80, words_per_line=20):
    """Generate deterministic text from random pseudo-words, one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (words[i : i + words_per_line] for i in range(0, n_words, words_per_line))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (0, None, "a"),
    (1, "", "a"),
    (2, " \t\r\n\x0b\x0c", None),
    (3, "word", "b"),
    (4, "WORD ", "b"),
    (5, "Élan élan vital   naïve 😀 漢字\x1c\x00", "é"),
    (6, prose("twice"), "a"),
    (6, prose("twice"), "a"),
    (7, prose("one id"), "b"),
    (7, prose("same id"), "b"),
    (None, prose("no id"), None),
    (None, prose("twice"), "a"),
    (None, None, None),
    (-8, prose("long", 40_000), "b"),
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from texts or (doc_id, text[, source]) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    records = [
        (doc_id, text, None, (*rest, "a")[0], None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    return create_literal_table(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_canonical_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, independent of Spark's row order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
