import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts, (doc_id, text) or (doc_id, text, lang) rows."""

    def build(rows):
        full = [(i, r, None) if isinstance(r, str) or r is None else (*r, None)[:3] for i, r in enumerate(rows)]
        return spark.createDataFrame([(d, t, lang, "s", len(t or "")) for d, t, lang in full], DOCS)

    return build


@pytest.fixture(scope="session")
def prose():
    """Random words of made-up syllables: same seed, same text."""
    import random

    def write(words, seed, syllables=("ka", "lo", "mi", "ter", "an", "sou", "be", "dri", "pol", "e", "vun", "gra")):
        r = random.Random(seed)
        return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(words))

    return write
