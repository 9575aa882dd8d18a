"""Synthetic text data for tests."""

import random

SYLLABLES = ["ka", "lo", "mi", "ñu", "ra", "the", "ing", "zé", "on", "st", "qu", "ü"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  two  spaces\u00a0 and\u2003 wide\u3000 ones \n\nthen\n",
    "It's 1,024.5 km; they'll say: \"no!\"... x. 's",
    "日本語のテキストです。🙂🙂 \x00\x1c\x85 end",
    "a<|endoftext|>b <|endoftext|> <s> </s>",
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(seed: int, n_words: int) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(random_words(seed, n_words))


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, null IDs, a duplicate row, and one ID with two texts."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(-1, 30_000)], first_id))
    duplicate = (first_id - 1, random_text(-2, 60))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id - 1, random_text(-3, 50)),
        (None, random_text(-4, 70)),
        (None, None),
    ]
