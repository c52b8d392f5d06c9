import pytest

from perfseries.operators.tags import apply_tag_rules, rule
from perfseries.plans.captures import import_captures
from tests.conftest import lines_frame
from tests.fixtures import AIX


def test_rules_in_order(spark):
    rules = [
        rule("", "host", "^lpar1$", {"site": "east"}, 1),
        rule("CPU_ALL,NFSCLIV3", "host", "lpar", {"tier": "gold", "team": "ops"}, 2),
        rule("DISKREADSERV", "name", "hdisk[12]", {"array": "fast"}, 3),
        rule("CPU_ALL", "host", "lpar", {"site": "west"}, 4),
        rule("", "tier", "gold", {"chained": "yes"}, 5),
    ]
    points = import_captures(lines_frame(spark, AIX), rules)
    assert points.count() == 17
    assert points.filter("tags['site'] = 'east'").count() == 17
    assert points.filter("tags['tier'] = 'gold' and tags['team'] = 'ops'").count() == 11
    assert points.filter("tags['array'] = 'fast'").count() == 4
    assert points.filter("tags['site'] = 'west'").count() == 0
    assert points.filter("tags['chained'] is not null").count() == 0


def test_empty_match_and_missing_tag(spark):
    df = spark.createDataFrame([("M", "h", "n", {"k": "v"}), ("M", None, "n", {})],
                               "measurement string, host string, name string, tags map<string,string>")
    out = apply_tag_rules(df, [rule("", "host", "", {"a": "1"}), rule("M", "k", "", {"b": "2"})])
    got = sorted((r["host"] or "", tuple(sorted(r["tags"].items()))) for r in out.collect())
    assert got == [("", ()), ("h", (("a", "1"), ("b", "2"), ("k", "v")))]


def test_bad_pattern_is_rejected(spark):
    df = spark.createDataFrame([("M", "h", "n", {})], "measurement string, host string, name string,"
                                                       " tags map<string,string>")
    with pytest.raises(ValueError):
        apply_tag_rules(df, [rule("", "host", "([", {"a": "1"})])
    assert apply_tag_rules(df, [rule("", "host", r"\p{L}+", {"a": "1"})]).first().tags == {"a": "1"}


def test_untouched_points_keep_their_tags(spark):
    rows = [("TOP", "lpar1", "%CPU", {"pid": "01", "command": "db"}),
            ("TOP", "lpar1", "%CPU", {"pid": "02", "command": "web"}),
            ("CPU_ALL", "lpar2", "User%", {})]
    points = spark.createDataFrame(rows, "measurement string, host string, name string, tags map<string,string>")
    out = apply_tag_rules(points, [rule("TOP", "command", "^db$", {"team": "dba", "command": "oracle"}, 1)])
    got = {(r["measurement"], r["host"], r["tags"].get("pid")): r["tags"] for r in out.collect()}
    assert got[("TOP", "lpar1", "01")] == {"pid": "01", "command": "oracle", "team": "dba"}
    assert got[("TOP", "lpar1", "02")] == {"pid": "02", "command": "web"}
    assert got[("CPU_ALL", "lpar2", None)] == {}
