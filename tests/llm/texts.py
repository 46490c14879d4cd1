"""Small made-up documents, odd ones included, for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
          # Extra columns whose names the library also uses for its own.
          "score string, label string, row_key string, copy int, node string, task int")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def sentence(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(words))


def rows_of(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    return [(i, t, "en", "web", None if t is None else len(t), "x", "y", "z", 7, "n", None) for i, t in texts]


def odd_texts(seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, shared passages, nulls, blanks, ties and a long text."""
    rng = random.Random(seed)
    base = sentence(rng, 120)
    passage = sentence(rng, 60, "äéxyzñ")
    words = base.split()
    near = " ".join([*words[:50], "changed", *words[51:]])
    texts: list[tuple[int | None, str | None]] = [
        (1, base), (2, near), (3, base), (4, sentence(rng, 80)), (5, f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}"),
        (6, f"{sentence(rng, 9)}\n{passage}  tail"), (7, None), (8, ""), (9, "!!! ???"), (10, "two words"), (11, "Two words."),
        (12, "a" * 3000), (13, sentence(rng, 20_000)), (None, sentence(rng, 50)), (None, None), (14, base[:150] * 3),
        (15, "日本語のテキスト 🎉 " * 20), (15, "another text of the same id"), (16, "x\0y z  w"),
    ]
    return texts + [texts[3], texts[3]]
