"""Made-up documents with every kind of odd row that the text operators must bear."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ha", "lo") for b in ("ran", "mel", "tis", "von", "pek", "sur")]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ","]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Texts by id: copies, near copies, shared passages and lines, empty, null, blank and very long ones."""
    passage = prose(99, 90)
    base = prose(1, 300)
    changed = base.split(" ")
    changed[150] = "changed"
    return {
        1: base, 2: base, 3: " ".join(changed), 4: None, 5: "", 6: "  \n\t ", 7: "short", 8: "SHORT",
        9: prose(2, 200) + "\n" + passage + "\n" + prose(3, 50), 10: prose(4, 150) + " " + passage,
        11: "This line repeats everywhere.\n" + prose(5, 60), 12: prose(6, 80) + "\n  THIS line repeats everywhere.\t",
        13: "This line repeats everywhere.", 14: "na " * 3000, 15: prose(7, 20_000), 16: "éÀ ß 漢字 😀́ İΣ <|endoftext|>",
        17: "one two three four", 18: "one two three four", 19: "\n\n\n", 20: "x" * 5000,
    }


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    return spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in odd_texts.items()], DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
