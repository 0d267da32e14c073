"""Raw extraction by rules on pages made up for the test, with values written out by hand."""

from datetime import datetime

import pytest

from vitrine.operators.extract import Rule
from vitrine.plans import captures as C

PAGE = """<html><body><h1 class=t> One <b>two</b>
</h1><h1 class=t hidden>x</h1><p>a<br>b<p>  c  d <i style="display:none">e</i>
<img class="pic" src=" /1.jpg "><img class=pic><table id=d><tr><th>K&amp;<td class=v>1 &lt; 2<tr><th>L<tr><td class=v>3</table>"""

SCALAR = [Rule(1, "title", "h1.t", "text"), Rule(2, "line", "p", "visible_text"), Rule(3, "image", ".pic", "attr:src"), Rule(4, "none", ".gone", "text")]
ROWS = "#d > tbody > tr"
RECORDS = [Rule(5, "details.key", "th", "inner_html", ROWS), Rule(6, "details.value", ".v", "text", ROWS)]


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [(1, PAGE), (1, PAGE), (2, None), (3, "")]
    return spark.createDataFrame([(i, datetime(2026, 3, 1), h) for i, h in rows], "snapshot_id long, captured_at timestamp, html string")


def test_first_matches(snapshots):
    only_here = [Rule(7, "title", "h1", "text", None, "mobile"), *RECORDS]  # rules of one category and of records take no part
    got = {(r.snapshot_id, r.rule_id): (r.field, r.value) for r in C.extract_first(snapshots, SCALAR + only_here).collect()}
    assert got == {
        (1, 1): ("title", " One two\n"), (1, 2): ("line", "a\nb"), (1, 3): ("image", " /1.jpg "), (1, 4): ("none", None),
        **{(3, r.rule_id): (r.field, None) for r in SCALAR},
    }


def test_all_matches(snapshots):
    got = {(r.snapshot_id, r.rule_id): r["values"] for r in C.extract_all(snapshots, SCALAR).collect()}
    assert got[1, 1] == [" One two\n", "x"] and got[1, 2] == ["a\nb", "c d"] and got[1, 3] == [" /1.jpg ", ""]
    assert got[1, 4] == [] and all(got[3, r.rule_id] == [] for r in SCALAR) and len(got) == 8


def test_records(snapshots):
    got = {(r.snapshot_id, r.record, r.idx, r.name): r.value for r in C.extract_records(snapshots, SCALAR + RECORDS).collect()}
    assert got == {
        (1, "details", 1, "key"): "K&amp;", (1, "details", 1, "value"): "1 < 2",
        (1, "details", 2, "key"): "L", (1, "details", 2, "value"): None,
        (1, "details", 3, "key"): None, (1, "details", 3, "value"): "3",
    }
