"""The corpus queries over a small corpus folder, each column against a plain version."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest
import xxhash

from shelfwise.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, texts by id) of made-up documents: repeats, copies, near copies, odd and empty ones."""
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(300)] + ["Été", "naïve", "THE", "the", "of", "𝒳", "it's", "end."]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(60)]
    texts += [passage, f"before {passage} after", texts[3], texts[3].upper(), texts[4] + " more", None, "", " \n\t", "a", "A",
              "line of text\n" * 40, " ".join(rng.choices(vocabulary, k=6000))]
    by_id = {7 * i: t for i, t in enumerate(texts)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "x") for i, t in by_id.items()], "doc_id long, text string, source string").repartition(
        3).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in by_id.items()}


def rows_by_id(df, texts):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_near_duplicate_groups(spark, corpus):
    folder, texts = corpus
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(folded(text))
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:  # smallest ids spread along the links until nothing changes
        spread = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
        if spread == group:
            break
        group = spread
    for i, r in rows_by_id(queries.near_duplicate_groups(spark, folder), texts).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", group[i])


def test_packed_sequences(spark, corpus):
    import tokenizers

    folder, texts = corpus
    library = tokenizers.Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    total = 0
    for i, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        total += len(ids)
        cuts = [ids[a:a + 4096] for a in range(0, len(ids), 4096)]
        want = [(n, 4096 * n, len(c), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in c))) for n, c in enumerate(cuts)]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]) == want
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == -(-total // 4096)


def test_bpe_round_trip(spark, corpus):
    import tokenizers

    folder, texts = corpus
    library = tokenizers.Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    for i, r in rows_by_id(queries.bpe_round_trip(spark, folder), texts).items():
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_repeated_passages(spark, corpus):
    folder, texts = corpus
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(d[a:a + 200] for d in data.values() for a in range(len(d) - 199))
    removed = 0
    for i, r in rows_by_id(queries.repeated_passages(spark, folder), texts).items():
        gone = bytearray(len(data[i]))
        for a in range(len(gone) - 199):
            if seen[data[i][a:a + 200]] > 1:
                gone[a:a + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data[i], gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(gone), sum(gone), spans, sha(kept))
        removed += sum(gone)
    assert removed > 1000


def test_document_token_counts(spark, corpus):
    import sentencepiece

    folder, texts = corpus
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    for i, r in rows_by_id(queries.document_token_counts(spark, folder), texts).items():
        n = len(library.encode(texts[i]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[i].encode()), n, n > 4096)


def test_language_model_scores(spark, corpus):
    folder, texts = corpus
    words = {i: [*WORD.findall(folded(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if fold(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    for i, r in rows_by_id(queries.language_model_scores(spark, folder), texts).items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(i, 7) == 2, len(words[i]), sum(counts[w] > 0 for w in words[i]), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[i]))
        assert r.score < 0
