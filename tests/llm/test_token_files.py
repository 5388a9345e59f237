"""Binary id files: exact round trips, order, places and random access."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_files
from tillroll.llm.byte_pairs import read_vocabulary


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31])
def test_packed_ids_unpack_anywhere(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    data = token_files.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    for start, count in ((0, 1001), (0, 0), (1, 1), (500, 77), (1000, 1)):
        assert (token_files.unpack(data, bits, start, count) == ids[start : start + count]).all()


def test_documents_equal_the_tokenizer_in_key_order(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [None, "", "über 日本 🙂", "<|endoftext|> as text", "many words " * 20_000, "a\n\n b"]
    rows = [(None if i % 11 == 10 else (i * 7) % 50, texts[i % len(texts)], i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long").repartition(4)
    path = str(tmp_path / "ids")
    token_files.write_documents(docs, read_vocabulary("byte_bpe_50k.tiktoken"), 0, path)
    found = sorted(token_files.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0, *[len(r.ids) for r in found]])[:-1].tolist()
    assert [r.key for r in found] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    encoded = sorted((str(k), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for k, t, _ in rows)
    assert sorted((str(r.key), r.ids) for r in found) == encoded

    part = json.loads((tmp_path / "ids" / token_files.MANIFEST).read_text())["parts"][0]["name"]
    index = pa.ipc.open_file(str(tmp_path / "ids" / f"{part}.arrow")).read_all().to_pylist()
    data = np.memmap(tmp_path / "ids" / f"{part}.ids", np.uint8, "r")
    for row in index[-3:]:
        one = token_files.unpack(data[row["block"] :], 16, row["place"], row["n_tokens"]).tolist()
        assert (str(row["key"]), one) in encoded


def test_no_rows_and_no_overwriting(spark, tmp_path):
    docs, path = spark.createDataFrame([], "doc_id string, text string"), str(tmp_path / "ids")
    token_files.write_documents(docs, read_vocabulary("byte_bpe_50k.tiktoken"), 0, path)
    assert token_files.read_ids(spark, path).collect() == []
    with pytest.raises(Exception, match="holds packed ids already"):
        token_files.write_documents(docs, read_vocabulary("byte_bpe_50k.tiktoken"), 0, path)
