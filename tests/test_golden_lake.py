"""End to end over the hand-written lake: load, stage, model, report, check."""

from datetime import date

import pytest

from chanlake import schemas
from chanlake.operators import ingest, marts, quality, reports, vision
from chanlake.operators.staging import stg_messages
from tests import golden


@pytest.fixture(scope="module")
def loaded(spark):
    listing = golden.message_listing(spark)
    classified = ingest.classify_documents(listing)
    raw = ingest.new_messages(classified, golden.empty(spark, schemas.RAW_MESSAGES)).cache()
    parsed = ingest.parse_image_paths(ingest.scan_image_lake(golden.image_listing(spark), keep_path=True))
    imgs = ingest.new_images(parsed, raw, golden.empty(spark, schemas.RAW_IMAGES)).cache()
    return listing, classified, raw, parsed, imgs


@pytest.fixture(scope="module")
def built(spark, loaded):
    _, _, raw, _, imgs = loaded
    return marts.model(raw, imgs, golden.detections(spark))


def test_raw_messages_and_second_load(spark, loaded):
    listing, classified, raw, _, _ = loaded
    assert sorted(r.message_id for r in raw.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert {r.message_id: r.channel_username for r in raw.collect()}[1] == "chan_a"
    again = ingest.new_messages(ingest.classify_documents(listing), raw)
    assert again.count() == 0


def test_message_audit(spark, loaded):
    listing, classified, raw, _, _ = loaded
    new_docs = ingest.new_message_documents(classified, golden.empty(spark, schemas.RAW_MESSAGES))
    audit = {r.status: r.files for r in ingest.load_audit_messages(listing, classified, new_docs).collect()}
    assert audit == {"ignored": 2, "corrupt": 1, "no_id": 2, "duplicate": 1, "inserted": 7,
                     "timestamp_defaulted": 1}


def test_image_load_and_audit(spark, loaded):
    _, _, raw, parsed, imgs = loaded
    assert sorted(r.image_path for r in imgs.collect()) == sorted([golden.A, golden.B, golden.C])
    audit = {r.status: r.files for r in ingest.load_audit_images(
        golden.image_listing(spark), parsed, raw, golden.empty(spark, schemas.RAW_IMAGES)).collect()}
    assert audit == {"ignored": 1, "bad_folder": 1, "bad_name": 1, "orphan": 1, "duplicate": 0, "inserted": 3}


def test_staging_and_fact(built):
    fct = {r.message_id: r for r in built.fct_messages.collect()}
    assert sorted(fct) == [1, 2, 4, 5, 6, 7]
    assert fct[1].num_images_attached == 2 and fct[2].num_images_attached == 0
    assert fct[1].message_length == 13 and fct[2].message_length == 9 and fct[5].message_length == 1
    assert fct[4].message_length is None and fct[4].message_views == 7 and fct[4].date_fk == date(2024, 3, 1)
    assert fct[1].sender_id == "-1001" and fct[2].message_views == 0
    assert fct[6].date_fk is None
    assert fct[7].message_text == "scraper shape"
    ch = {r.channel_username: r.channel_sk for r in built.dim_channels.collect()}
    assert ch["chan_a"] == "7cc14ed36364ea5df1672187670d2ed9"


def test_literal_keys_drop_scraper_shape(loaded):
    _, _, raw, _, _ = loaded
    ids = sorted(r.message_id for r in stg_messages(raw, key_aliases=False).collect())
    assert ids == [1, 2, 4, 5, 6]


def test_reports(built):
    act = reports.channel_activity(built.fct_messages, built.dim_channels, built.dim_dates, "CHAN_A").collect()
    assert [tuple(r) for r in act] == [("chan_a", date(2024, 3, 1), 3, 107, 2, 11.0)]
    act_b = reports.channel_activity(built.fct_messages, built.dim_channels, built.dim_dates, "chan_b").collect()
    assert [tuple(r) for r in act_b] == [("chan_b", date(2024, 3, 2), 2, 0, 0, 7.0)]
    hits = reports.search_messages(built.fct_messages, built.dim_channels, "cream").collect()
    assert [r.message_id for r in hits] == [6, 2, 1]
    top = reports.top_products(built.fct_image_detections).collect()
    assert [tuple(r) for r in top] == [("bottle", 2), ("person", 1)]


def test_pattern_and_limit_validation(built):
    with pytest.raises(ValueError):
        reports.search_messages(built.fct_messages, built.dim_channels, "c")
    with pytest.raises(ValueError):
        reports.search_messages(built.fct_messages, built.dim_channels, "cream", 501)
    with pytest.raises(ValueError):
        reports.top_products(built.fct_image_detections, 0)
    assert reports.channel_activity(built.fct_messages, built.dim_channels, built.dim_dates,
                                    "chan\\_%").count() == 2


def test_latest_detection_is_newest(built):
    rows = {(r.image_path, r.detected_object_class): r.confidence_score
            for r in built.fct_image_detections.collect()}
    assert rows == {(golden.A, "bottle"): 0.4, (golden.A, "person"): 0.3, (golden.B, "bottle"): 0.7}


def test_suite_reports_planted_failures(loaded, built):
    _, _, raw, _, imgs = loaded
    suite = quality.run_suite(quality.tables_of(built, raw, imgs)).collect()
    assert len(suite) == 29
    failing = {(r.test, r.model, r.column_name): r.failures for r in suite if r.failures}
    assert failing == {("not_null", "fct_messages", "date_fk"): 1,
                       ("image_consistency", "fct_messages", "has_image_attachment"): 1}
    assert [r.message_id for r in quality.check_image_consistency(built.fct_messages).collect()] == [4]


def test_pending_images(spark, loaded):
    _, _, _, _, imgs = loaded
    before = vision.pending_images(imgs, golden.empty(spark, schemas.DETECTIONS)).collect()
    assert sorted(r.image_path for r in before) == sorted([golden.A, golden.B, golden.C])
    assert vision.pending_images(imgs, golden.detections(spark)).count() == 0


def test_strict_views_fail_lenient_views_default(spark):
    import pytest as _pytest
    from chanlake.operators.staging import LENIENT, stg_messages as stage
    from datetime import datetime, timezone
    when = datetime(2024, 3, 1, tzinfo=timezone.utc)
    # Made-up raw rows: a malformed view count, an out-of-range one and a padded integer string.
    raw = spark.createDataFrame([
        (1, "chan_a", when, '{"id": 1, "message": "a", "views": "1.2K"}'),
        (2, "chan_a", when, '{"id": 2, "message": "b", "views": 99999999999}'),
        (3, "chan_a", when, '{"id": 3, "message": "c", "views": " 42 "}'),
        (4, "chan_a", when, '{"id": 4, "message": "d", "views": null}'),
    ], schemas.RAW_MESSAGES)
    with _pytest.raises(Exception, match="malformed views"):
        stage(raw).collect()
    lenient = {r.message_id: r.message_views for r in stage(raw, views=LENIENT).collect()}
    assert lenient == {1: 0, 2: 0, 3: 42, 4: 0}
    assert stage(raw.where("message_id IN (3, 4)")).count() == 2
