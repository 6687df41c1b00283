"""Decoding topic records: kept fields, flags and quarantine reasons."""

from builders import TOPIC_SCHEMA, at, post_json, topic
from trendlens.sources.messages import decode_posts, quarantine_records
from trendlens.streaming.relay import is_object

# Payloads made up for the tests.
MESSAGES = [
    ('{"extended_tweet":{"full_text":"#c","entities":{"hashtags":[{"text":"Aa"},{"text":"b"}]}},"user":{"screen_name":"U1"},"id":1}', "Aa", "U1", True),
    ('{\n  "extended_tweet": {"full_text":"#c","entities":{"hashtags":[]}},\n  "user": {"screen_name":"u1"}, "id": 2\n}', None, "u1", True),
    ('{"extended_tweet":{},"user":{"screen_name":"u2"},"id":3}', None, "u2", True),
    ('{"extended_tweet":null,"user":{"screen_name":"u3"},"id":4}', None, "u3", False),
    ('{"retweeted_status":{"extended_tweet":{"full_text":"flu"}},"user":{"screen_name":"u4"},"id":5}', None, "u4", False),
    ('{"extended_tweet":{"full_text":"x","entities":{"hashtags":null}},"user":null,"id":6}', None, None, True),
]


def test_decoded_fields(spark):
    rows = [(i, m[0], at(13, 0)) for i, m in enumerate(MESSAGES)]
    got = {r.msg_offset: r for r in decode_posts(topic(spark, rows)).collect()}
    assert len(got) == len(MESSAGES)
    for i, (_, tag, author, ext) in enumerate(MESSAGES):
        r = got[i]
        assert r.is_extended is ext
        assert r.screen_name == author
        assert (r.hashtags[0] if r.hashtags else None) == tag


def test_unicode_escapes_and_exact_strings(spark):
    value = post_json("Ünï", "  café ❤️\n", [" Tag "])
    r = decode_posts(topic(spark, [(0, value, at(13, 0))])).collect()[0]
    assert r.full_text == "  café ❤️\n"
    assert r.hashtags == [" Tag "]
    assert r.screen_name == "Ünï"


def test_quarantine_reasons_and_partition_of_records(spark):
    rows = [
        (0, None, at(13, 0)),
        (1, "{bad", at(13, 0)),
        (2, '{"id": 1, "extended_tweet": {"full_text": "cut', at(13, 0)),
        (3, "[1, 2]", at(13, 0)),
        (4, '"text"', at(13, 0)),
        (5, "", at(13, 0)),
        (6, post_json("a", "flu", []), at(13, 0)),
        (6, post_json("a", "flu", []), at(13, 0)),
        (7, '{"user": {"screen_name": "b"}}', at(13, 0)),
    ]
    df = topic(spark, rows)
    bad = {r.msg_offset: r.reason for r in quarantine_records(df).collect()}
    good = {r.msg_offset for r in decode_posts(df).collect()}
    assert bad == {0: "null_value", 1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json"}
    assert good == {6, 7}
    assert not (set(bad) & good)


def test_repeated_record_counts_once_and_retry_counts_again(spark):
    v = post_json("a", "flu", ["x"], post_id=9)
    df = topic(spark, [(0, v, at(13, 0)), (0, v, at(13, 0)), (1, v, at(13, 1))])
    rows = decode_posts(df).collect()
    assert sorted(r.msg_offset for r in rows) == [0, 1]


DECODES = ('{"id":"77"}', '{"id":99999999999999999999}', '{"user":"bob"}', '{"extended_tweet":"text"}', '{"extended_tweet":[]}', '{"extended_tweet":{"entities":{"hashtags":{}}}}', '{"id":8}\n ')
REJECTED = (
    "{'id':9}", '{"x":NaN}', '{"id":8} trailing junk', "[1]", "{bad", '{"id":1} {"id":2}', '{"id":3}}', '{"id":5}x}', '{"id":6} // }',
    '{"id":1},{"id":2}', '{"id":1}] junk', '{"id":1},"x":2', "null", " ", '{"id":1},{"_check":7}',
)


def test_exactly_the_json_objects_decode(spark):
    """All payloads are made up; the relay follows the same rule."""
    rows = [(i, v, at(13, 0)) for i, v in enumerate(DECODES + REJECTED)]
    records = topic(spark, rows)
    good = set(range(len(DECODES)))
    assert {r.msg_offset for r in decode_posts(records).collect()} == good
    assert {r.msg_offset for r in quarantine_records(records).collect()} == set(range(len(rows))) - good
    lines = spark.createDataFrame([(i, v) for i, v, _ in rows], "i int, line string")
    assert {r.i for r in lines.where(is_object(lines.line)).collect()} == good


def test_bytes_that_are_no_text_are_rejected(spark):
    values = [b'{"id":1,"x":"\xff\xfe"}', b'{"id":2,"x":"\xc3\xa9"}']  # made up: the first is not UTF-8
    records = spark.createDataFrame([(i, 0, "feed.extended", v, at(13, 0)) for i, v in enumerate(values)], TOPIC_SCHEMA)
    assert [r.post_id for r in decode_posts(records).collect()] == [2]
    assert [r.reason for r in quarantine_records(records).collect()] == ["invalid_json"]


def test_any_extended_tweet_but_null_counts(spark):
    payloads = ['{"extended_tweet":"text"}', '{"extended_tweet":[]}', '{"extended_tweet":{}}', '{"extended_tweet":null}', "{}"]  # made up
    found = decode_posts(topic(spark, [(i, v, at(13, 0)) for i, v in enumerate(payloads)]))
    assert [r.is_extended for r in found.orderBy("msg_offset").collect()] == [True, True, True, False, False]
