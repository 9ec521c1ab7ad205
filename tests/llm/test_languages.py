"""Viterbi labels against all labellings, and the letters that decide a text's language."""

from itertools import product

import numpy as np
import pytest

from chanlake.llm.language import fit, identify, viterbi

ENGLISH, RUSSIAN = "the cat saw another small house over there", "кошка увидела большой старый дом около реки"


def best_total(scores, penalty):
    return max(sum(row[label] for row, label in zip(scores, labels)) - penalty * sum(one != other for one, other in zip(labels, labels[1:]))
               for labels in product(range(scores.shape[1]), repeat=len(scores)))


def test_labels_are_the_best_of_all():
    draw = np.random.default_rng(5)
    counts = np.array([1, 6, 0, 3, 5, 6])
    scores = draw.normal(0, 3, (counts.sum(), 3)).astype(np.float32)
    labels, first = viterbi(scores, counts, 2.0), 0
    for count in counts:
        rows, own = scores[first:first + count], labels[first:first + count]
        total = sum(row[label] for row, label in zip(rows, own)) - 2.0 * np.count_nonzero(own[1:] != own[:-1])
        assert total == pytest.approx(best_total(rows, 2.0), abs=1e-3)
        first += count


def test_signs_are_no_letters_and_letters_decide(make_docs):
    model = fit(make_docs([(1, ENGLISH, "en"), (2, RUSSIAN, "ru")]))
    texts = ["½ ²", "", None, "12 _ 。", "ª", ENGLISH + " " + RUSSIAN[:30], RUSSIAN]
    found = [row.lang_pred for row in identify(make_docs(list(enumerate(texts))), model).orderBy("doc_id").collect()]
    assert found[:4] == ["und"] * 4 and found[4] != "und"  # the ordinal sign is a letter
    assert found[5:] == ["en", "ru"]  # more English letters, though the Russian ones take more bytes


def test_many_languages(make_docs):
    names = [f"l{number:03d}" for number in range(200)]
    # Made-up languages: each repeats a few words of its own.
    texts = [" ".join(f"{chr(97 + number % 26)}{chr(97 + number // 26)}q{ending}" for ending in ("ab", "cd", "ef") * 5) for number in range(200)]
    docs = make_docs([(number, text, name) for number, (name, text) in enumerate(zip(names, texts))])
    found = identify(docs, fit(docs)).orderBy("doc_id").collect()
    assert sum(row.lang_pred == name for row, name in zip(found, names)) > 190
