"""The corpus operators on small rows built here, null, empty, repeated and tied ones included."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import chat, decontamination, fingerprints, lines, packing, passages, shards, similarity
from millrace.llm.words import split_words, utf8
from tests.oracle import assert_same, duck_connection

DOCS = "doc_id bigint, text string, lang string, start bigint, node string"  # two names that operators use inside
TOKENIZERS = os.environ["TOKENIZER_DIR"]
RNG = random.Random(7)


def prose(n, rng=RNG):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ré", "tu", "sen"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", i, "x") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "  \n\t", "one", prose(40), prose(40) + "\n" + "x" * 200_000]


def odd_rows(spark):
    """Odd texts, a repeated row and null ids."""
    df = table(spark, ODD)
    return df.union(df.where("doc_id = 4")).union(spark.createDataFrame([(None, "one", None, None, None)] * 2, DOCS))


def test_words_match_a_regular_expression():
    texts = ["Hello hello\x0bWÖRLD", None, "", " a  b\r\nc ", "É é"]
    found = split_words(*utf8(pa.array(texts)))
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for t in texts]
    assert np.diff(found.first).tolist() == [len(w) for w in want]
    flat = sum(want, [])
    assert len({(h, w) for h, w in zip(found.hashes.tolist(), flat, strict=True)}) == len(set(flat)) == len(set(found.hashes.tolist()))


def test_digests_find_edits_and_nothing_else():
    texts = [prose(300) for _ in range(20)]
    for a, b in zip(texts, texts[1:], strict=False):
        edited = a[:len(a) // 2] + b[:len(a) // 2]
        assert fingerprints.overlap(*map(fingerprints.digest, (a, edited))) > 0.3
        assert fingerprints.overlap(*map(fingerprints.digest, (a, b))) < 0.1
    assert fingerprints.digest(None) == fingerprints.digest("") and fingerprints.overlap("", fingerprints.digest("a")) == 0
    assert fingerprints.overlap(fingerprints.digest("a"), fingerprints.digest("a")) == 1


def test_chat_turns_are_read_back_exactly(spark):
    # Made-up turns that quote the template's marks, escaped ones too.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", None, "", "<|endoftext|> <s>", "é\n日本"]
    rows = [(i % 2, i // 2, "assistant" if i % 3 else "user", t) for i, t in enumerate(texts)] + [(None, None, None, "x")] * 2
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    template, got = chat.Template(TOKENIZERS), []
    for r in chat.format_conversations(turns, TOKENIZERS).collect():
        ids, role_text = np.array(r["ids"]), template.read(np.array(r["ids"]))
        got.append((r["conv_id"], *role_text))
        assert template.text(ids[np.array(r["loss_mask"], bool)]) == (role_text[1] if role_text[0] == "assistant" else "")
        assert sum(r["formatted"].count(m) for m in chat.MARKS) == 3 + (r["position"] == 0)
    assert Counter(got) == Counter((c, role or "", text or "") for c, _, role, text in rows)


def test_repeated_passages_keep_the_first_occurrence(spark):
    shared, short = prose(60), prose(10)
    docs = table(spark, [short + "\n" + shared, "a\n " + shared.upper() + "\nb", short, None])
    spans = passages.repeated_passages(docs)
    assert [(r.doc_id, r.kept_doc_id) for r in spans.collect()] == [(1, 0)]
    left = {r.doc_id: r for r in passages.remove_spans(docs, spans).collect()}
    assert left[1].text == "a\n\nb" and left[1].removed[0].start == 2 and left[0].text.endswith(shared) and left[3].text is None


def test_repeated_passages_span_short_lines(spark):
    lines, common = [prose(12) for _ in range(6)], prose(12)
    passage = "\n".join([common, *lines])
    docs = table(spark, [common + "\n" + prose(60), "x\n" + passage, "y\n\n" + passage.replace("\n", "\n\n") + "\nz",
                         "\n".join(lines[:4]), "\n".join([common] * 12)])
    spans = passages.repeated_passages(docs)
    found = sorted((r.doc_id, r.start, r.kept_doc_id, r.kept_start) for r in spans.collect())
    # The last text is one line over and over: its first five lines stay.
    assert found == [(2, 3, 1, 2), (4, 5 * len(common) + 5, 4, 0)]
    left = {r.doc_id: r.text for r in passages.remove_spans(docs, spans).collect()}
    assert left[2] == "y\n\n\nz" and left[4].split("\n")[:5] == [common] * 5 and left[4].strip("\n").count("\n") == 4


@pytest.mark.parametrize("min_words,frequent", [(8, 4), (50, 4), (50, None)])
def test_repeated_passages_equal_a_search_for_every_run(spark, monkeypatch, min_words, frequent):
    if frequent:
        monkeypatch.setattr(passages, "FREQUENT", frequent)
    rng = random.Random(8)
    shared = [prose(n, rng) for n in (min_words, min_words + 1, min_words + 3, 2 * min_words, 3 * min_words, min_words - 1, min_words // 2)]
    texts = [None, "", "é " * (3 * min_words), shared[3], shared[3]]
    for _ in range(60):  # passages anywhere in a line, whole or in part, between other words
        parts = [prose(rng.randint(0, 30), rng)]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(shared).split()
            cut = rng.choice([0, 0, len(words) // 3])
            parts += [rng.choice([" ", "\n", "\t\n "]).join(words[cut:]).replace("k", rng.choice("kK")), prose(rng.randint(0, 9), rng)]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    seen, want = {}, []
    for doc, text in enumerate(texts):
        words = [(m.end() - len(m[2] or m[3]), m.end(), (m[2] or m[3]).strip().lower())
                 for m in re.finditer(r"((?:^|\n)([^\S\n]*\S+)|(\S+))", text or "")]
        for i in range(len(words) - min_words + 1):
            start, end = words[i][0], words[i + min_words - 1][1]
            kept = seen.setdefault(tuple(w for *_, w in words[i:i + min_words]), (doc, start, end))
            if kept[0] != doc or start >= kept[2]:
                if want and want[-1][0] == doc and start < want[-1][2]:
                    want[-1][2] = end
                else:
                    want.append([doc, start, end, *kept[:2]])
    found = passages.repeated_passages(table(spark, texts).repartition(3), min_words).collect()
    assert sorted(map(list, found)) == want and len(want) > 20


def joined_rows(df, key):
    """Rows that each join of ``df`` on columns named like ``key`` made; ``df`` has been collected."""
    def nodes(plan):
        yield plan
        inner = {"AdaptiveSparkPlanExec": "executedPlan"}.get(kind := plan.getClass().getSimpleName(), "plan" if "QueryStage" in kind else None)
        for child in [getattr(plan, inner)()] if inner else [plan.children().apply(i) for i in range(plan.children().size())]:
            yield from nodes(child)
    return [n.metrics().apply("numOutputRows").value() for n in nodes(df._jdf.queryExecution().executedPlan())
            if "Join" in n.getClass().getSimpleName() and key in n.leftKeys().toString()]


def test_lines_repeated_everywhere_are_looked_up_once_a_document(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", 4)
    docs = table(spark, ["la " * 300] * 20)
    spans = passages.repeated_passages(docs)
    assert sorted((r.doc_id, r.start, r.kept_doc_id) for r in spans.collect()) == [(0, 150, 0), *((i, 0, 0) for i in range(1, 20))]
    rows = joined_rows(spans, "unit")
    assert rows and max(rows) <= 20 * 2  # not one for each of the 251 places in each text


def test_packing_covers_every_token_once(spark):
    from tokenizers import Tokenizer
    docs = table(spark, ["a <|endoftext|> b", None, prose(3000), "  \n\n é"])
    whole = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, TOKENIZERS).orderBy("doc_id", "start").collect()
    for doc in docs.collect():
        own = [p for p in pieces if p.doc_id == doc.doc_id]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == whole.encode(doc.text or "", add_special_tokens=False).ids + [1]
    assert len({p.sequence_id for p in pieces}) == len(pieces) and {p.length & (p.length - 1) for p in pieces} == {0}


def test_shards_follow_weights_and_new_ones_only_take(spark):
    df = spark.range(20_000).withColumnRenamed("id", "key")
    placed = shards.assign_shards(shards.assign_shards(df, "key", [1, 2, 1]), "key", [1, 2, 1, 1], "grown")
    rows = shards.number_within(placed, "shard").collect()
    sizes = Counter(r.shard for r in rows)
    assert all(abs(sizes[s] - share) < 400 for s, share in ((0, 5000), (1, 10_000), (2, 5000)))
    assert all(r.grown in (r.shard, 3) for r in rows)
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s])) for s in sizes)


def test_benchmark_passages_are_found_and_others_are_not(spark):
    items = [prose(n) for n in (15, 33, 58)]
    words = items[2].split()
    edited = " ".join(words[:30] + ["other"] + words[31:])  # similarity 0.83
    texts = [prose(50) + " " + items[0] + " " + prose(9), re.sub("[a-z]", lambda m: m[0].upper(), items[1]), prose(99), edited, None, "", " ".join(items[1].split()[::-1])]
    benchmark = spark.createDataFrame(list(enumerate([*items, None, ""])), "item_id bigint, text string")
    found = decontamination.with_benchmark_matches(table(spark, texts), benchmark).collect()
    assert {r.doc_id: [m.item for m in r.matches] for r in found} == {0: [0], 1: [1], 2: [], 3: [2], 4: [], 5: [], 6: []}


def test_benchmark_passages_with_gaps_and_additions_are_found():
    short, long = (prose(n).split() for n in (40, 200))
    benchmark = decontamination.Benchmark([" ".join(short), " ".join(long)])
    texts = [(short[:35] + prose(60).split(), 0, 0, 35), (short[6:], 0, 0, 34), (prose(30).split() + long[:90] + long[110:], 1, 30, 180),
             (long[:100] + prose(20).split() + long[100:], 1, 0, 220)]
    texts += [(long[:at] + prose(15).split() + long[at + 15:], 1, 0, 200) for at in range(20, 170, 10)]
    data, offsets = utf8(pa.array([" ".join(t[0]) for t in texts]))
    found = benchmark.matches(data, offsets)
    assert {i: [m[:3] for m in found.get(i, [])] for i in range(len(texts))} == {i: [t[1:]] for i, t in enumerate(texts)}


def test_benchmark_passages_that_items_share_weigh_the_same_in_parts(spark, monkeypatch):
    words = prose(58).split()
    items = [" ".join(words), *(" ".join(words) + " " + prose(n) for n in (3, 4, 5)), prose(30), prose(30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = table(spark, [" ".join(words[:30] + ["other"] + words[31:])])
    whole, = decontamination.with_benchmark_matches(docs, benchmark).collect()
    assert {m.item: round(m.similarity, 2) for m in whole.matches}[0] == 0.83
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    parts, = decontamination.with_benchmark_matches(docs, benchmark).collect()
    assert sorted(parts.matches) == sorted(whole.matches)


def brute_force(rows, k, over):
    """Components by comparing all pairs."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for _, t in rows]
    sets = [{tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set() for w in words]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and 100 * len(a & b) >= over * len(a | b) and a:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return {rows[i][0]: (len(sets[i]), least[group[i]]) for i in range(len(rows))}


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(5)
    for shared, changed in [(0, 1), (200, 0), (200, 25), (200, 90), (5000, 800)]:
        drawn = rng.integers(1, 1 << 62, shared + 2 * changed).astype(np.uint64)
        one, other = drawn[:shared + changed], np.delete(drawn, np.s_[shared:shared + changed])
        apart = np.bitwise_count((similarity.parity_bits(one) ^ similarity.parity_bits(other)).view(np.uint64)).sum()
        assert apart <= len(np.setxor1d(one, other))


@pytest.mark.parametrize("over", [50, 80, 85])
def test_similar_sets_share_a_signature(over):
    rng, threshold = np.random.default_rng(5), similarity.Threshold(over)
    for _ in range(400):
        common = int(np.exp(rng.uniform(0, 7)))
        room = (100 - over) * common // over  # elements that only one set may have
        own = int(rng.integers(0, room + 1))
        drawn = rng.integers(0, 1 << 63, common + room).astype(np.uint64)
        one, other = np.sort(drawn[:common + own]), np.sort(np.delete(drawn, np.s_[common:common + own]))
        sets = similarity.Sets(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]))
        found, owner = similarity.signatures(sets, threshold)
        assert room == 0 or np.isin(found[owner == 0], found[owner == 1]).any()


def test_groups_in_batches_equal_groups_at_once(monkeypatch):
    monkeypatch.setattr(similarity.SharedGroups, "HELD", 5)
    rng = np.random.default_rng(5)
    for _ in range(200):
        rows = np.array(sorted(zip(rng.integers(0, rng.integers(1, 20), 100).tolist(), rng.integers(0, 12, 100).tolist(), strict=True)))
        rows = rows[:rng.integers(0, 100)]
        groups, given = similarity.SharedGroups(), {}
        parts = np.split(rows, np.sort(rng.integers(0, len(rows) + 1, 6)))
        for batch in [*(groups.add(p[:, 0], p[:, 1]) for p in parts), groups.end()]:
            for row in batch.to_pylist():
                given.setdefault(row["signature"], []).extend(n for n in (row["node"], row["partner"]) if n is not None)
        whole = {frozenset(rows[rows[:, 0] == s, 1].tolist()) for s in rows[:, 0]}
        assert {frozenset(g) for g in given.values()} == {g for g in whole if len(g) > 1}
        assert all(len(g) == len(set(g)) for g in given.values())


@pytest.mark.parametrize("k,over", [(4, 85), (5, 80)])
def test_similarity_join_equals_all_pairs(spark, k, over):
    rng, texts = random.Random(3), [None, "", "one", "One", "one two", prose(6)]
    for size in (8, 20, 60, 150):
        base = prose(size, rng).split()
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 6, 8):
            words = list(base)
            for _ in range(edits):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[], ["new"], [words[at], prose(1, rng)]])
            texts.append(" ".join(words))
    docs = table(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs, k, similarity.Threshold(over)).collect()}
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()], k, over)


@pytest.mark.parametrize("same_id", [7, None])
def test_similarity_join_tells_rows_with_one_id_apart(spark, same_id):
    rng, rows = random.Random(4), []
    for i in range(8):
        words = prose(60, rng).split()
        rows += [(same_id, " ".join(words)), (100 + i, " ".join([*words[:-1], "other"]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter((r.doc_id, r.component_id) for r in similarity.similar_documents(docs).collect())
    names = [same_id or 100 + i for i in range(8)]
    assert got == Counter([(same_id, n) for n in names] + [(100 + i, n) for i, n in enumerate(names)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_lines_match_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same(lines.shared_line_removal(spark, root), duck_connection(root), lines.SHARED_LINE_REMOVAL_SQL)
