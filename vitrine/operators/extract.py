"""Rule-driven extraction over any table with an HTML column.

A rule is ``(selector, mode)``, optionally scoped to the elements matching a
``row_selector``.  :func:`extract` runs every rule against every page in a
single Arrow-batched Python pass (one parse per page, rules compiled once per
task) and returns, per rule, the raw values of all matches in document order:

* a rule without ``row_selector`` gives ``array<string>``: the value of each
  matching element (first match = element 0, ``[]`` when nothing matches);
* a rule with ``row_selector`` gives ``array<string>`` with one entry per row
  element: the value of the first match inside it, NULL when none.

Everything after the pass (first/all/records shapes, cleaning, fallbacks,
gates) is ordinary Spark expressions, so Catalyst sees all of it.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators import dom

# Workers need not have this package installed: the pass and the tree helper
# travel with the task.
cloudpickle.register_pickle_by_value(dom)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages whose values a task holds as Python objects at one time; these take many times the space of the page.
PAGES_AT_ONCE = 50

EXISTS = "exists"  # internal mode: [''] when the selector matches (inside any row element), [] otherwise


@dataclass(frozen=True)
class Rule:
    rule_id: int
    field: str
    selector: str | None
    mode: str
    row_selector: str | None = None
    category: str | None = None

    @property
    def column(self) -> str:
        return f"r{self.rule_id}" if self.rule_id >= 0 else f"rm{-self.rule_id}"

    def checked(self) -> "Rule":
        """Reject selectors and modes outside the supported subset before any task runs."""
        if self.selector:
            dom.Selector(self.selector)
        if self.row_selector:
            dom.Selector(self.row_selector)
        if self.mode != EXISTS:
            dom.check_mode(self.mode)
        return self


def rules_from_table(field_rules: DataFrame) -> list[Rule]:
    """Read the rule table (a small configuration table) into checked rules."""
    rows = field_rules.select(
        "rule_id", "category", "field", "row_selector", "selector", "mode"
    ).collect()
    return [
        Rule(r.rule_id, r.field, r.selector, r.mode, r.row_selector, r.category).checked()
        for r in sorted(rows, key=lambda r: r.rule_id)
    ]


def _compile(rules):
    out = []
    for r in rules:
        sel = dom.Selector(r.selector) if r.selector else None
        row = dom.Selector(r.row_selector) if r.row_selector else None
        out.append((r.column, sel, row, r.mode))
    return out


def _values(doc, sel, row, mode, row_cache):
    if row is None:
        if mode == EXISTS:
            return [""] if sel.first(doc) is not None else []
        return [dom.read(e, mode) for e in sel.select(doc)]
    rows = row_cache.get(row.text)
    if rows is None:
        rows = row_cache[row.text] = row.select(doc)
    if mode == EXISTS:
        return [""] if any(sel is None or sel.first(doc, r) is not None for r in rows) else []
    vals = []
    for r in rows:
        e = r if sel is None else sel.first(doc, r)
        vals.append(None if e is None else dom.read(e, mode))
    return vals


def few_pages(batches):
    """The same rows in batches of :data:`PAGES_AT_ONCE` at most."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _pass(batches, rules, html_col, keep):
    compiled = _compile(rules)
    list_type = pa.list_(pa.string())
    fields = [pa.field(c, list_type) for c, _, _, _ in compiled]
    for batch in few_pages(batches):
        cols = [[] for _ in compiled]
        for page in batch.column(html_col):
            html = page.as_py()
            if html is None:
                for c in cols:
                    c.append(None)
                continue
            doc = dom.parse(html)
            row_cache: dict = {}
            for c, (_, sel, row, mode) in zip(cols, compiled):
                c.append(_values(doc, sel, row, mode, row_cache))
        arrays = [pa.array(c, type=list_type) for c in cols]
        if arrays:
            struct = pa.StructArray.from_arrays(arrays, fields=fields)
        else:
            struct = pa.array([{}] * batch.num_rows, type=pa.struct([]))
        names = list(keep) + ["x"]
        yield pa.RecordBatch.from_arrays([batch.column(k) for k in keep] + [struct], names=names)


def extract(pages: DataFrame, rules: list[Rule], html_col: str = "html", keep=None) -> DataFrame:
    """Run ``rules`` over ``pages`` in one Python pass.

    Returns the ``keep`` columns (default: all but the HTML) plus a struct
    column ``x`` holding one ``array<string>`` field per rule, named by
    :attr:`Rule.column`.  Select and filter ``pages`` before calling: the
    optimiser cannot look inside the pass."""
    keep = [c for c in pages.columns if c != html_col] if keep is None else list(keep)
    rules = [r.checked() for r in rules]
    src = pages.select(*keep, html_col)
    schema = T.StructType(
        [src.schema[k] for k in keep]
        + [
            T.StructField(
                "x",
                T.StructType(
                    [T.StructField(r.column, T.ArrayType(T.StringType())) for r in rules]
                ),
            )
        ]
    )

    def run(batches):
        return _pass(batches, rules, html_col, keep)

    return src.mapInArrow(run, schema)


def first_value(values: str | F.Column):
    """Value of the first match; NULL when nothing matched."""
    c = F.col(values) if isinstance(values, str) else values
    return F.get(c, 0)
