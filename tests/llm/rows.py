"""Small made-up documents for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_documents(n: int = 120, seed: int = 5) -> list[tuple]:
    """Random short texts with exact copies, near copies, shared passages,
    repeated lines, and null, empty, blank and non-ASCII texts."""
    rng = random.Random(seed)
    vocabulary = [("".join(rng.choice("abcdéfgß") for _ in range(rng.randint(1, 7)))) for _ in range(300)]

    def sentence(n_words: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n_words)).capitalize() + rng.choice(".!?")

    def text() -> str:
        return "".join(sentence(rng.randint(1, 14)) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randint(1, 12)))

    passage = " ".join(sentence(12) for _ in range(6))
    texts: list[str | None] = [None, "", " \n\t ", "one", "Two words", " x y  z", "a\x00b \x1f c", "spam " * 400,
                               "<|endoftext|> is <|endoftext|> text", "tail \n", "x　 y   z it's 1234,5"]
    while len(texts) < n:
        kind = rng.random()
        old = rng.choice([t for t in texts if t])
        if kind < 0.1:
            texts.append(old)
        elif kind < 0.3:
            words = old.split(" ")
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        elif kind < 0.45:
            texts.append(text() + "\n" + passage + "\n" + text())
        elif kind < 0.5:
            line = sentence(6)
            texts.append("\n".join([line, sentence(5), line, line]))
        else:
            texts.append(text())
    rng.shuffle(texts)
    return [(i, t, None if i % 17 == 0 else "en", None if i % 13 == 0 else f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]
