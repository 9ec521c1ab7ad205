"""Token counts, packing and language identification."""

from collections import defaultdict

import pytest
from tokenizers import normalizers

from chanlake.llm import language, packing, tokens
from chanlake.llm.tokens import ChunkedEncoder, count_tokens, load_tokenizer, tokenizer_path

TEXTS = [None, "", " ", "Hello,  world!\n\n\tit's  <|endoftext|> done... ", "é   ß  x\x1cy !\x1cz", "word" * 900,
         "don't'll 12 345\r\n" * 400, " " * 3000, "日本語のテキスト。" * 200, "Mixed CASE, words; and (more) 'quotes'. " * 200,
         "H\u0331 J\u030c T\u0308. I\u0307 E\u0301 <|ENDOFTEXT|>"]


def test_counts_equal_the_librarys(make_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = load_tokenizer(path)
    docs = make_docs(list(enumerate(TEXTS)) + [(0, None)], ["'old' AS n_tokens"])
    for chunk, overlap in ((64, 8), (1000, 50), (10 ** 6, 10)):
        for row in count_tokens(docs, path, chunk=chunk, overlap=overlap).collect():
            text = row.text or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_overlaps_widen_until_they_align():
    encoder = load_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    text = "a b " + "x" * 500 + " c d " * 50
    assert ChunkedEncoder(encoder, 40, 6).count(text) == len(encoder.encode(text))


def test_a_word_is_kept_once():
    cache = tokens.PieceCache(load_tokenizer(tokenizer_path("word_bpe_49k.json")), tokens.packed_ids, fold=True)
    cache.learn([[b"some", b"plain"], [b"plain", b"words"]])
    assert sum(len(kept) for kept in vars(cache).values() if isinstance(kept, dict)) == 3


def test_plain_words_are_left_to_the_model():
    for file in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        library = load_tokenizer(tokenizer_path(file))
        cache = tokens.PieceCache(library, tokens.packed_ids)
        words = ["some", "plain", "words", "internationalization", "zzzqqq", "Capital", "naïve", " spaced"]
        ids = cache.learn([words])
        assert cache.letters is not library
        assert [ids(word) for word in words] == [tokens.packed_ids(library.encode(word, add_special_tokens=False).ids) for word in words]
    library.normalizer = normalizers.Replace("a", "b")
    assert tokens.letters_tokenizer(library) is library


def test_packed_pieces_hold_every_token_once(make_docs):
    path = tokenizer_path("word_bpe_49k.json")
    library = load_tokenizer(path)
    rows = list(enumerate(TEXTS)) + [(None, "no id")]
    found = packing.pack_documents(make_docs(rows), path, end_id=2, capacity=64, least_cut=4, group_bytes=5000).collect()
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for row in found:
        assert row.length * 4 == len(row.ids) > 0
        documents[row.doc_id][row.start] = row.ids
        sequences[row.sequence_id][row.offset] = row.length
    for doc_id, text in rows:
        ids = tokens.packed_ids(library.encode(text or "", add_special_tokens=False).ids + [2])
        assert b"".join(part for _, part in sorted(documents[doc_id].items())) == ids
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces.items())]
        assert [0, *ends[:-1]] == sorted(pieces) and ends[-1] <= 64


@pytest.mark.parametrize("lengths", [[], [1], [10] * 9, [4096, 5000, 3, 100], list(range(1, 400))])
def test_packing_leaves_little_room(lengths):
    sizes = [sum(piece[2] for piece in pieces) for pieces in packing.pack(lengths, 4096, 32)]
    assert sum(sizes) == sum(lengths)
    assert all(size > 4096 - 32 or size & (size - 1) == 0 for size in sizes)


def test_first_fit_takes_the_first_bin_with_room():
    bins = packing.Bins(4, 10)
    assert [bins.take(size) for size in (7, 6, 4, 3, 1)] == [0, 1, 1, 0, 2]


# Made-up sentences in three languages.
EN, DE, RU = "the weather is nice and the children play outside", "das wetter ist schön und die kinder spielen draußen", \
    "погода хорошая и дети играют на улице"


def test_languages_and_their_spans(make_docs, spark):
    model = language.fit(make_docs([(1, EN, "en"), (2, DE, "de"), (3, RU, "ru"), (4, None, "en"), (5, "x", None)]))
    rows = [(1, EN), (2, f"{DE}. {DE}. {EN}."), (3, "хорошая игра"), (4, None), (5, "123 !?"), (6, ""), (7, EN.upper()), (7, EN.upper())]
    found = {row.doc_id: row for row in language.identify(make_docs(rows, ["1 AS score"]), model, penalty=5).collect()}
    assert [found[number].lang_pred for number in range(1, 8)] == ["en", "de", "ru", "und", "und", "und", "en"]
    assert [(span.lang, span.start, span.end) for span in found[2].lang_spans] == [("de", 0, 18), ("en", 18, 27)]
    assert all(0 <= row.score <= 1 for row in found.values())
    nothing = language.fit(make_docs([(1, EN)]).where("false"))
    assert {row.lang_pred for row in language.identify(make_docs(rows), nothing).collect()} == {"und"}


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(docs.where("doc_id % 3 > 0"))
    held_out = language.identify(docs.where("doc_id % 3 = 0"), model)
    assert held_out.where("lang_pred = lang").count() > 0.97 * held_out.count()


def test_copies_of_a_text_are_learned_once(make_docs):
    texts = [(EN, "en"), (EN[:40], "en"), (DE, "de")]
    model = language.fit(make_docs([(number, *row) for number, row in enumerate(texts)]))
    copied = make_docs([(number, *row) for number, row in enumerate(texts + texts[:1] * 50)])
    assert (language.fit(copied).weights == model.weights).all()
    assert language.fit(copied, rows_per_language=1).languages == ["de", "en"]
    assert language.fit(make_docs([(number, EN, "en") for number in range(60)]), rows_per_language=1).languages == ["en"]
