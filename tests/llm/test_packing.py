import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsgrid.llm import packing
from newsgrid.llm.packing import pack
from newsgrid.llm.text import utf8

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")

#: Made-up texts with what word-wise tokenisation could get wrong.
ODD = ["It's DON'T. l'été, ÉCOLE!", "a\x1cb\x1f c\x85d\u3000e", "<|endoftext|> <|ENDOFTEXT|>", "İstanbul. İ. ΣΑΣ", "A\u030angstro\u0308m e\u0301.", "x²ª 12,5 a.b.", "!!! ... a"]


def test_pieces_join_to_the_whole_token_stream(spark, odd_documents, no_documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = spark.createDataFrame([(100 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").where("doc_id is null or doc_id not in (7, 9)").union(texts)
    pieces = pack(documents, path, length=64).toPandas()
    for key, text in documents.collect():
        own = pieces[pieces["doc_id"].isna() if key is None else pieces["doc_id"] == key].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()][:-1]
        assert set(own["doc_tokens"]) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()][:-1]
        assert sequence["length"].sum() <= 64
    assert pack(no_documents, path).count() == 0
    assert pack(odd_documents, path).where("start = 0").count() == odd_documents.count()


def test_ranges_hold_equally_many_bytes(spark):
    # Made-up texts: a third are copies of one text, some are very long, and all use the same few words.
    rows = [(i, "same old text " * 20 if i % 3 == 0 else f"word{i % 7} and word{i % 11} " * (4000 if i % 50 == 1 else 15)) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = documents.select("doc_id", packing.curve_key(utf8("text")).alias("key"), F.octet_length("text").cast("long").alias("weight"))
    ranges, n = packing._ranges(keyed, 300_000)
    held = [r[0] for r in ranges.groupBy("range").agg(F.sum("weight")).select("sum(weight)").collect()]
    assert n > 10 and ranges.count() == 3000
    assert max(held) < 2.5 * sum(held) / n
