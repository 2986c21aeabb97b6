"""Small corpora and plain restatements of what the corpus jobs compute."""

from __future__ import annotations

import random
import re

WHITE = r"[\x20\x09-\x0D]+"


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles(text: str | None) -> frozenset:
    w = words(text)
    return frozenset(tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset()


def similarity(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Rows made up for the tests: NULLs, blanks, repeats, a very long text, near copies and unusual characters."""
    base = prose(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    long = prose(2, 30_000)
    return [
        (1, " ".join(base)),
        (2, "  ".join(base)),
        (3, " ".join(near)),
        (4, None),
        (5, ""),
        (6, " \n\t"),
        (7, " ".join(long)),
        (8, "Été übel x 中文 \U0001f600 ok"),
        (9, "two words"),
        (9, "two words"),
        (10, "a" * 50_000),
        (None, "no id"),
        (None, " ".join(base)),
        (11, " ".join(base).upper()),
    ]


def documents(spark, rows):
    """``rows`` of id and text as a table, with columns whose names the jobs use themselves."""
    wide = [(*r, None if k % 3 else "en", f"s{k % 2}", k, 7, "x") for k, r in enumerate(rows)]
    return spark.createDataFrame(wide, "doc_id bigint, text string, lang string, source string, score int, node int, component string")
