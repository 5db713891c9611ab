"""Packing: every token of every document lies in one place, related documents lie together."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchside.llm.packing import WordIds, pack_corpus, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def check(pieces, documents, tokenizer, length):
    """``pieces``: (id, start, length, document's tokens, sequence, offset, crc32)."""
    wanted = {doc: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for doc, text in documents}
    by_document, by_sequence = {}, {}
    for doc, start, size, total, sequence, offset, crc in pieces:
        assert total == len(wanted[doc]) and size > 0
        assert crc == zlib.crc32(np.array(wanted[doc][start : start + size], "<u4").tobytes())
        by_document.setdefault(doc, []).append((start, start + size))
        by_sequence.setdefault(sequence, []).append((offset, offset + size))
    assert by_document.keys() == wanted.keys()
    for spans, ends in ((by_document, {d: len(w) for d, w in wanted.items()}), (by_sequence, None)):
        for key, found in spans.items():
            found.sort()
            assert found[0][0] == 0 and all(a[1] == b[0] for a, b in zip(found, found[1:]))
            if ends:
                assert found[-1][1] == ends[key]
            else:
                assert found[-1][1] <= length and found[-1][1].bit_count() == 1
    return by_sequence


def _pieces(df):
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    return [tuple(r) for r in df.select(*names, F.crc32("token_ids")).collect()]


def test_ids_equal_those_of_whole_texts(tokenizer):
    # Invented texts around the places where words are cut.
    texts = ["It's 5's a'b ''ll, x',y (we're) <|endoftext|>ok <|ENDOFTEXT|> don't!?", "É́é ñ,̃ ≠ İI ǅ…a, a… ½x２", "a b　c\x1cd\x85e\x00f\tg​h", "", None, "日本語テキスト、です。123abc456", "x" * 3000 + " 'S'T'"]
    rng = random.Random(6)
    texts += ["".join(rng.choice("aB 'st.,5é́ñ…<|>\n") for _ in range(200)) for _ in range(300)]
    words = WordIds(open(PATH, encoding="utf-8").read())
    words.MOST_IDS = 2000
    import pyarrow as pa

    for _ in range(2):
        found = words.texts(pa.array(texts, pa.string()))
        assert [f.tolist() for f in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_every_token_has_one_place(spark, tokenizer):
    # Invented texts: two kinds with few words in common, copies, a very long one and odd rows.
    rng = random.Random(2)
    documents = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(50)}" for _ in range(rng.randrange(60)))) for i in range(300)]
    documents += [(i, documents[1][1]) for i in range(300, 400)] + [(400, None), (401, ""), (402, "long words " * 5000), (None, "without id")]
    docs = spark.createDataFrame([(*d, 5) for d in documents], "doc_id long, text string, start int")
    for size in (128, 2048):
        sequences = check(_pieces(pack_documents(docs, PATH, length=size, shard_tokens=3000)), documents, tokenizer, size)
        assert sum(s[-1][1] == size for s in sequences.values()) > len(sequences) / 2
    assert pack_documents(docs.limit(0), PATH).collect() == []


def test_sequences_hold_related_documents(spark):
    # Invented texts on twenty subjects.
    rng = random.Random(8)
    words = [["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(30)] for _ in range(21)]
    rows = [(i, " ".join(rng.choice(words[rng.choice([i % 20, 20])]) for _ in range(120))) for i in range(400)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), PATH)
    sequences = packed.groupBy("sequence_id").agg(F.count_distinct(F.col("doc_id") % 20).alias("subjects"), F.count_distinct("doc_id").alias("documents"))
    found = sequences.agg(F.sum("subjects"), F.sum("documents")).first()
    assert found[0] < 0.6 * found[1]


def test_checksums_of_a_corpus(spark, sf001, tokenizer):
    documents = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32")
    check([tuple(r) for r in pack_corpus(spark, sf001).select(*names).collect()], documents, tokenizer, 2048)
