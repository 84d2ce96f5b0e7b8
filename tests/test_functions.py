"""Column functions on handmade values, odd ones included.

All names, emails and bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recordflow.functions.profile import envelope, flatten_record, is_complete, parse_message
from recordflow.functions.text import email_problem, normalize_key
from recordflow.functions.timestamps import age_at, iso_instant, iso_wallclock, keyed_text


def _one_col(spark, values, type_="binary"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_message_classification(spark):
    values = [None, b"", b"{}", b"null", b"[1, 2]", b'"text"', b"12", b'{"first_name": "A"',
              b"\xc3\x28", b'  \n{"first_name": "\\u00c9va", "postcode": 1234, "First_Name": "x", "extra": 1}\n',
              b'{"first_name": "A"} trailing', b'[1] x', b' true ']
    df = _one_col(spark, values).select(parse_message(F.col("v")).alias("p"))
    got = [(r.p.status, r.p.fields and (r.p.fields.first_name, r.p.fields.postcode)) for r in df.collect()]
    assert got == [("null", None), ("empty", None), ("ok", (None, None)), ("not_object", None),
                   ("not_object", None), ("not_object", None), ("not_object", None), ("malformed", None),
                   ("malformed", None), ("ok", ("Éva", "1234")), ("malformed", None),
                   ("malformed", None), ("not_object", None)]


def test_iso_parsing(spark):
    values = ["1993-07-20T09:44:18.674Z", "1993-07-20T11:44:18+02:00", "1993-07-20", "1993-07-20T09:44:18",
              "not-a-date", "2020-02-30", "1993-07-20 09:44:18", None]
    df = _one_col(spark, values, "string")
    rows = df.select(iso_instant(F.col("v")).alias("i"), iso_wallclock(F.col("v")).alias("w"),
                     keyed_text(iso_wallclock(F.col("v"))).alias("k")).collect()
    assert [r.w for r in rows] == [dt.datetime(1993, 7, 20, 9, 44, 18, 674000), dt.datetime(1993, 7, 20, 9, 44, 18),
                                   dt.datetime(1993, 7, 20), dt.datetime(1993, 7, 20, 9, 44, 18),
                                   None, None, None, None]
    assert rows[0].k == "1993-07-20T09:44:18.674Z"
    assert rows[2].k == "1993-07-20T00:00:00.000Z"


def test_envelopes(spark):
    bodies = [
        '{"results": [{"name": {"first": "A", "last": "B"}, "gender": null, "location": {"street": {"number": 7, '
        '"name": "Mill Road"}, "city": null, "state": "S", "country": "C", "postcode": 1234}, "email": "a@b.example", '
        '"login": {"username": "u"}, "dob": {"date": "2000-01-01"}, "registered": {"date": "2010-01-01"}, '
        '"phone": "1", "picture": {"medium": "m"}}, {"name": {}}]}',
        '{"results": [{"name": {"first": "A"}, "location": null}]}',
        '{"results": []}', '{"error": "quota"}', "<html>oops</html>", None,
    ]
    df = _one_col(spark, bodies, "string").select(envelope(F.col("v")).alias("e"))
    df = df.select("e", is_complete(F.col("e.first")).alias("complete"), *flatten_record(F.col("e.first")))
    rows = df.collect()
    assert [r.e is not None for r in rows] == [True, True, False, False, False, False]
    assert rows[0].complete
    assert rows[0].e.extra == 1
    assert rows[0].address == "7 Mill Road, None, S, C" and rows[0].postcode == "1234" and rows[0].gender is None
    assert rows[1].complete is False and rows[1].address == "None None, None, None, None"


def test_text_rules(spark):
    values = [" A.B@Example.COM\t", None, "a b@x.com", "a@@x.com", "@x.com", "a@", "a@x", "a@.x.com", "a@x.com."]
    df = _one_col(spark, values, "string").select(normalize_key(F.col("v")).alias("n"),
                                                   email_problem(F.col("v")).alias("p"))
    rows = df.collect()
    assert rows[0].n == "a.b@example.com" and rows[0].p == "space"
    assert [r.p for r in rows[1:]] == ["null", "space", "at_count", "local", "domain", "domain", "domain", "domain"]


def test_age(spark):
    df = spark.createDataFrame([(dt.datetime(2000, 7, 1, 12), ), (dt.datetime(2000, 7, 2), ), (None, )],
                               "dob timestamp_ntz")
    ages = [r.a for r in df.select(age_at(F.col("dob"), F.lit(dt.date(2026, 7, 1))).alias("a")).collect()]
    assert ages == [26, 25, None]
