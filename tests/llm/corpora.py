"""Small test corpora. All text is synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their own columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "serial",
    "score",
    "label",
    "shard",
    "slot",
    "range",
    "secrets",
    "text_hash",
    "root",
    "copy",
    "a.b",
)


def random_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def with_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = (
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One"),
    (5, "Ünïcode 😀 with\u00a0odd\u2003spaces,\r\nnul \x00 and   runs\n\n of them"),
    (6, "a repeated row"),
    (6, "a repeated row"),
    (7, "one id"),
    (7, "two texts"),
    (None, "no id at all"),
    (None, None),
    (-(2**62), random_text(60_000, seed=1)),
    (2**62 + 1, "z" * 20_000),
)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
