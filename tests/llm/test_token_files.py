"""Token files are read back exactly, whole and in part."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import token_files

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("percentile", [0, 50, 99, 100])
def test_blocks_hold_any_ids(percentile):
    rng = np.random.default_rng(2)
    for ids in ([7], [0] * 3000, [0, 2**32 - 1], rng.integers(0, 50_000, 2048), rng.zipf(1.3, 5000) % 2**32, np.arange(1025)):
        ids = np.array(ids, np.uint32)
        data, block_at = token_files.pack_ids(ids, percentile)
        assert len(block_at) == -(-len(ids) // token_files.BLOCK)
        for start, stop in [(0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) - 1, len(ids)), (0, 0)]:
            assert np.array_equal(token_files.read_ids(data, block_at, start, stop), ids[start:stop])


def test_outliers_cost_little():
    ids = np.full(1024, 5, np.uint32)
    ids[::100] = 50_000
    assert len(token_files.pack_ids(ids, 98)[0]) < 100 < len(token_files.pack_ids(ids, 100)[0])


@pytest.mark.parametrize("empty", [False, True])
def test_documents_are_read_back_in_order(spark, tmp_path, empty):
    # "<|endoftext|>" is the vocabulary's special token, quoted inside a text.
    texts = ["one two", None, "", "a <|endoftext|> é\n", "word " * 60_000, "one two"]
    rows = [(9 - i, t, i, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, None), (4, "again", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int, file string").repartition(3)
    token_files.write_token_files(docs.limit(0) if empty else docs, str(tmp_path / "tokens"), TOKENIZERS)
    table = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    got = sorted(table.withColumn("ids", token_files.token_ids(table.data, table.block_at)).collect(), key=lambda r: r.start)
    encode = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json").encode
    want = [] if empty else sorted((d is not None, d or 0, [*encode(t or "", add_special_tokens=False).ids, 2]) for d, t, *_ in rows)
    assert [r.doc_id for r in got] == [d if known else None for known, d, _ in want]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in got) == sorted(ids for *_, ids in want)
