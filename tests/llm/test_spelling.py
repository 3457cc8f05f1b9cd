"""Near words, forms and roots against comparisons of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from batchgate.llm.spelling import spelling_forms, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    out, form = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        form[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
        out[w] = (n, len(others), form[w], counts.get(form[w]))
    def root(w): return w if form[w] is None else root(form[w])
    return {w: (*x, root(w)) for w, x in out.items()}


def result(df) -> dict[str, tuple]:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


def test_forms_equal_all_pairs(spark):
    """Words made up for the test: crowded ones over few letters, runs of one letter, and chains of forms."""
    rng = random.Random(11)
    words = {"".join(rng.choice("abé漢") for _ in range(rng.randrange(5, 9))) for _ in range(400)}
    words |= {"a" * n for n in range(5, 30)} | {"b" * n + "a" for n in range(5, 12)}
    counts = {w: rng.choice([3, 3, 4, 7, 20, 60, 200]) for w in words} | {"a" * n: 3 * 2**(n - 5) for n in range(5, 30)}
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert result(spelling_forms(df)) == plain(counts)


@pytest.mark.parametrize("rows", [[], [None, "", "12 34"]])
def test_no_words(spark, rows):
    assert spelling_variants(spark.createDataFrame([(r,) for r in rows], "text string")).count() == 0


def test_words_of_texts(spark):
    """Texts made up for the test; the multiplication sign lies within the range of letters."""
    texts = ["Größe größe Größe GRößE house_house,House housé a×bcd A×BCD a×bcd", None, "house " * 900 + "hause hause Hause tiny tiny tiny", "𝒳house漢house"]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    got = result(spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")))
    assert got == plain(counts) and got["hause"][2] == "house"
