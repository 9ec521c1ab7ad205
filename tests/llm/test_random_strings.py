"""The Markov models on held-out strings: random ones are found, ordinary identifiers left alone."""

import random
import string
import time

import pytest

from chanlake.llm import jobs, secrets

ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_", string.ascii_letters + string.digits + "+/",
             string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, "0123456789ABCDEF"]
# Names as they occur in code, paths and links.
NAMES = ["getUserProfileByEmailAddress2", "src/main/java/com/example/App2024", "2024-01-31T12-00-00-backup", "internationalization_of_things_v2",
         "user_session_timeout_seconds_30", "MAX_CONNECTIONS_PER_HOST_64", "articles/2023/05/17/spring-cleaning-tips", "0000-0002-1825-0097-1234-5678",
         "release-notes-for-version-10-2-1", "en/products/category/page-12", "thumbnail_large_1920x1080_final", "chapter-07-the-long-way-home",
         "=====2====================", "--------------------------1", "aaaaaaaaaaaaaaaaaaaaaaaa1", "12345678901234567890"]


@pytest.fixture(scope="module")
def ratios(spark, sf001):
    docs = jobs.read_table(spark, sf001, "documents")
    return secrets.train(secrets.training_samples(docs.where("doc_id % 2 = 0"), share=1.0))


def flagged(make_docs, ratios, texts):
    found = secrets.find_secrets(make_docs(list(enumerate(texts))), ratios)
    return {row.doc_id for row in found.where("exists(secrets, span -> span.kind = 'random')").collect()}


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_random_strings_are_found(make_docs, ratios, alphabet):
    draw = random.Random(9)
    texts = ["see " + "".join(draw.choices(alphabet, k=draw.randrange(20, 50))) + " there" for _ in range(300)]
    assert len(flagged(make_docs, ratios, texts)) >= 0.9 * sum(any(char.isdigit() for char in text) for text in texts)


def test_identifiers_are_left_alone(make_docs, ratios, spark, sf001):
    held_out = jobs.read_table(spark, sf001, "documents").where("doc_id % 2 = 1 AND text IS NOT NULL")
    names = [row.value for row in secrets.training_samples(held_out, share=1.0).where("NOT is_random AND value RLIKE '[0-9]'").collect()]
    assert len(names) > 2000 and len(flagged(make_docs, ratios, names)) <= 0.01 * len(names)
    assert [NAMES[number] for number in flagged(make_docs, ratios, NAMES)] == []


def test_time_grows_with_the_length(make_docs, ratios):
    draw = random.Random(1)
    text = "".join(draw.choices(ALPHABETS[2], k=1_000_000))
    start = time.monotonic()
    assert flagged(make_docs, ratios, [text, "short"]) == {0}
    assert time.monotonic() - start < 60
