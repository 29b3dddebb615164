"""Parsing of the raw line formats, with made-up lines."""

from murmuration.sources.lines import parse_geo_lines, parse_review_lines, valid_reviews


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_review_lines(spark):
    # made-up review lines, including malformed ones
    lines = ["good movie\t1", '"bad movie\t0', "good\t1\textra", "so so\t2", "so so\t1.0",
             "no label", "", "text\t", "\t1", "meh\t 1", "ok\t1\r", "tab\tinside\t0", "x\t\r"]
    parsed = parse_review_lines(_lines(spark, lines))
    rows = {r["line_id"]: (r["text"], r["label_raw"]) for r in parsed.rows.collect()}
    bad = {r["line_id"] for r in parsed.malformed.collect()}
    assert bad == {5, 6, 7}
    assert rows[0] == ("good movie", "1") and rows[1] == ('"bad movie', "0")
    assert rows[2] == ("good", "1") and rows[8] == ("", "1") and rows[10] == ("ok", "1\r")
    assert rows[11] == ("tab", "inside") and rows[12] == ("x", "\r")
    valid = {r["line_id"]: (r["text"], r["label"]) for r in valid_reviews(parsed.rows).collect()}
    assert valid == {0: ("good movie", 1), 1: ('"bad movie', 0), 2: ("good", 1), 8: ("", 1)}


def test_geo_lines(spark):
    # made-up geotagged lines, including malformed ones
    lines = ["1.5,2.5,7,hello", "1,2,a, b,,", "1,2", "1,2,my TWEET here", "north,2,hello",
             "", "5", " 3.5 , -4 ,x", "n/a,1,t", ",,,", "1,2,,", "+1.,.5,t", "1e400,1,t"]
    parsed = parse_geo_lines(_lines(spark, lines))
    rows = {r["line_id"]: (r["x"], r["y"], r["text"]) for r in parsed.rows.collect()}
    bad = {r["line_id"] for r in parsed.malformed.collect()}
    assert bad == {4, 5, 6, 8, 9, 12}
    assert rows[0] == (1.5, 2.5, "hello")
    assert rows[1] == (1.0, 2.0, " b")
    assert rows[2] == (1.0, 2.0, "2")
    assert rows[3] == (1.0, 2.0, "my TWEET here")
    assert rows[7] == (3.5, -4.0, "x")
    assert rows[10] == (1.0, 2.0, "2")
    assert rows[11] == (1.0, 0.5, "t")
    assert len(rows) + len(bad) == len(lines)
