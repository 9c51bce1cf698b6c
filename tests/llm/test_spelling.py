"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from millrace.llm import spelling


def one_edit(a, b):
    """Exactly one letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def variants(counts, min_chars, min_count):
    known = {w: n for w, n in counts.items() if w and len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in known if one_edit(w, v)] for w in known}
    form = {}
    for w in known:
        best = min(((-known[v], v) for v in near[w]), default=(0, None))
        form[w] = best[1] if -best[0] >= 2 * known[w] else None
    out = set()
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, known[w], len(near[w]), known.get(form[w])))
    return out


@pytest.mark.parametrize("letters,min_chars", [("ab", 1), ("abé", 5), ("aàb", 4)])
def test_equals_a_comparison_of_all_pairs(spark, letters, min_chars):
    rng, counts = random.Random(6), Counter({None: 9, "": 9})
    for _ in range(150):
        counts["".join(rng.choice(letters) for _ in range(rng.randint(1, 9)))] += int(rng.paretovariate(0.7))
    counts = Counter({w: min(n, 400) for w, n in counts.items()})
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")
    got = spelling.spelling_variants(words, min_chars, 3).collect()
    want = variants(counts, min_chars, 3)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_long_chains_of_forms_lead_to_their_end(spark):
    chain = ["a" * n for n in range(5, 13)]
    words = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(3 << i)], "word string")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(words).collect()}
    assert got == {w: (form, chain[-1]) for w, form in zip(chain, [*chain[1:], None], strict=True)}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Größe ÉTÉ don't x2y", 0), (2, None, 0), (None, "  ", 0), (3, "日本 a\nA", 0)], "doc_id bigint, text string, word int")
    got = Counter((r.doc_id, r.word) for r in spelling.text_words(docs).collect())
    assert got == Counter([(1, w) for w in ("größe", "ÉtÉ", "don", "t", "x", "y")] + [(3, "a")] * 2)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_no_vocabulary_goes_through_the_driver(spark):
    words = spark.createDataFrame([("apple",)] * 9 + [("aple",), ("applle",)] * 3, "word string")
    for df in (spelling.near_words(words.distinct()), spelling.spelling_variants(words, 4)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
