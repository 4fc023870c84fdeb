"""The message-log parser: one JSON object per line is good, anything else is
quarantined; field values stay as their JSON text."""

from pyspark.sql import functions as F

from tessera.sources import messages as M


def test_good_lines_and_quarantine(spark):
    # made-up and deliberately corrupted message lines for the test
    lines = [
        (1, "log_main", '{"webId":"home-pc","type":"2","stopTime":123}'),
        (2, "log_main", '{"webId":"pkg-1-buy-up"'),
        (3, "log_main", "\x00\x00garbage"),
        (4, "log_main", "[1,2]"),
        (5, "log_main", '"text"'),
        (6, "log_main", '{"webId":"x"} trailing'),
        (7, "log_main", '{"webId":null,"WebId":"other"}'),
        (8, "log_main", "  {}  "),
    ]
    df = spark.createDataFrame(lines, "msg_id long, topic string, line string").withColumn("etl_dt", F.lit("d"))
    good, bad = M.split_good_bad(M.parse_lines(df, M.text_schema(M.WEB_FIELDS)))
    events = {r.msg_id: r for r in M.events_of(good, M.WEB_FIELDS).collect()}
    assert sorted(events) == [1, 7, 8]
    assert events[1].channel == "main" and events[1].stoptime == "123" and events[1].type == "2"
    assert events[7].webid is None
    assert sorted(r.msg_id for r in bad.collect()) == [2, 3, 4, 5, 6]
