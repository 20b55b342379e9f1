"""Small synthetic test corpora. All text is generated from random syllables or letters."""

import random

from docketry.sources.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ou", "st", "ly"],
    "fi": ["kä", "ssa", "uu", "ll", "nen", "ki", "yö"],
    "ru": ["пр", "ов", "ст", "ки", "на", "ый", "же"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key score fingerprint component_id digest keep_id kept copies rate domain quality count seed anchor place "
    "document word bucket _rank _salt row_no leaf folder license odd.name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34 !!",
    "\x00",
    "😀 ▁ é É �",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame from tuples of doc_id, text and optionally lang and source."""
    return create_small_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(partitions)


def with_conflicting_columns(df):
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.selectExpr("*", *(f"map('mine', 1) AS `{name}`" for name in names))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, an exact duplicate, a shared id and a null id."""
    rng = random.Random(0)
    duplicate_row = (101, generate_text(rng, 40), "en", "b")
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100, generate_text(rng, 40_000), "en", "a"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 30), "en", None),
    ]
    return rows + [
        (102, generate_text(rng, 25, lang), lang, "a") for lang in ("en", "fi")
    ]


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
