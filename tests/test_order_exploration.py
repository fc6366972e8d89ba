"""Each section of the long report against the job it repeats."""

from __future__ import annotations

from collections import defaultdict

from conftest import _close, data_dir
from ledgerlens.plans.order_exploration import SECTIONS, exploration_report_sections


def test_sections_repeat_their_jobs(spark):
    got = defaultdict(dict)
    for r in exploration_report_sections(spark, data_dir("sf0.001")).collect():
        assert (r.item, r.metric) not in got[r.section]
        got[r.section][r.item, r.metric] = r.value
    assert set(got) == {job.__name__ for job in SECTIONS}
    for job in SECTIONS:
        df, want = job(spark, data_dir("sf0.001")), {}
        text = [c for c, kind in df.dtypes if kind == "string"]
        for r in df.collect():
            item = "|".join(r[c] for c in text if r[c] is not None)
            want |= {(item, c): None if r[c] is None else float(r[c]) for c in df.columns if c not in text}
        assert got[job.__name__].keys() == want.keys()
        assert all(_close(v, want[k]) for k, v in got[job.__name__].items()), job.__name__
