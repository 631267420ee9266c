"""Token ids equal those of the tiktoken and tokenizers libraries on random and on stored texts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa

from cohortml.llm import byte_bpe, huffman_ids
from cohortml.llm.arrow_text import blocks
from cohortml.llm.cached_encoder import CachedEncoder


def random_texts(draw: random.Random, count: int) -> list[str | None]:
    """Short texts, made up of characters at which tokenizers split, fold or combine."""
    signs = "abcXYZ  \t\n\r\x0b\x1c\x85\xa0　é日😀ß'´.,!1234567890s'll're-_<|>İſḰ"
    return [None, "", *("".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(count))]


def test_ids_equal_the_libraries(spark, small_dir):
    import tiktoken
    from tokenizers import Tokenizer

    tokens = byte_bpe.read_ranks(byte_bpe.rank_file())
    ranks = {token: i for i, token in enumerate(tokens)}
    bytewise = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    wordwise = Tokenizer.from_file(huffman_ids.word_tokenizer())
    wordwise.encode_special_tokens = True
    expected = [bytewise.encode_ordinary, lambda text: wordwise.encode(text, add_special_tokens=False).ids]
    # The small limit empties the tables of pieces several times.
    definitions = [byte_bpe.definition(tokens), Path(huffman_ids.word_tokenizer()).read_text()]
    encoders = [CachedEncoder(definition, limit=1 << 19) for definition in definitions]
    stored = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    table = pa.RecordBatch.from_pydict({"text": pa.array(random_texts(random.Random(5), 10_000) + stored, pa.string())})
    for block in blocks([table], "text", 100_000):
        for encoder, encode in zip(encoders, expected):
            ids, offsets = encoder.ids(block["text"])
            for text, a, b in zip(block["text"].to_pylist(), offsets[:-1], offsets[1:]):
                assert ids[a:b].tolist() == encode(text or "")


def test_ids_decode_where_they_were_made(spark):
    texts = random_texts(random.Random(7), 300)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    encoded = byte_bpe.encode(docs, decoded=True)
    assert {r.doc_id: bytes(r.decoded) for r in encoded.collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}
    again = byte_bpe.decode(encoded.drop("decoded"))
    assert again.columns == encoded.columns and again.exceptAll(encoded).isEmpty()
