import os
import random

from pyspark.sql import functions as F

from shelfwise.llm.bpe import Codec, read_tokenizer
from shelfwise.llm.lexicon import compile_lexicon
from shelfwise.llm.token_counts import token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def odd_texts():
    rng = random.Random(1)
    parts = [" ", "\n", "\t", "a", "'s", "é", "1", "<|endoftext|>", ".", "\x1c", "\xa0", "日本", "́", "👍🏽", "B", "'",
             "\r\n", "\x01", "  ", "\x85", "​"]
    return [None, "", "word " * 20_000] + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(600)]


def test_lexicon_finds_exactly_its_words():
    rng = random.Random(1)
    words = sorted({bytes(rng.choices(b"abc", k=rng.randint(0, 7))) for _ in range(900)})
    lexicon = compile_lexicon((w, [i] * (i % 3)) for i, w in enumerate(words))
    place = {w: i for i, w in enumerate(words)}
    asked = words + [bytes(rng.choices(b"abcd", k=rng.randint(0, 9))) for _ in range(500)]
    assert lexicon.ranks(asked).tolist() == [place.get(w, -1) for w in asked]
    assert len(lexicon.final) < sum(map(len, words)) / 5
    assert compile_lexicon([]).ranks([b"a", b""]).tolist() == [-1, -1]


def test_ids_and_text_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), odd_texts()
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    for codec in (Codec(path), Codec(path).fit(docs, lexicon_size=50)):
        got = (docs.select("doc_id", codec.encode(F.col("text")).alias("found"))
               .select("doc_id", "found", codec.decode(F.col("found")).alias("back")).collect())
        assert len(got) == len(texts)
        for r in got:
            want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
            assert r.found == want
            assert r.back == library.decode(want, skip_special_tokens=False)


def test_decoding_broken_bytes():
    bpe = read_tokenizer(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    assert bpe.decode([bpe.byte_ids[0xC3]]) == "�"


def test_counts_and_cache(spark, tmp_path):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, texts = sentencepiece.SentencePieceProcessor(model_file=path), odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts + texts[:50])],
                                 "doc_id long, text string, n_tokens long")
    cache = str(tmp_path / "counts")
    for part in (docs.where("doc_id % 2 = 0"), docs, docs):
        got = token_counts(part, path, cache, limit=8).collect()
        assert len(got) == part.count()
        for r in got:
            text = (texts + texts[:50])[r.doc_id] or ""
            n = len(library.encode(text))
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 8)
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert token_counts(docs.where("false"), path, cache).count() == 0
    other = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_counts(docs, other, cache).count()
    assert spark.read.parquet(cache).select("tokenizer").distinct().count() == 2
