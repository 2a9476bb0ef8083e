"""The integrity report names every referring column, also one without references."""

from __future__ import annotations

from screenmart.plans import quality
from screenmart.tables import read_lake_tables


def test_an_empty_dump_gives_zeros(spark, tiny_dir):
    tables = read_lake_tables(spark, tiny_dir)
    tables["title_crew"] = tables["title_crew"].limit(0)
    report = {r.reference: tuple(r)[1:] for r in quality.orphan_references(quality.orphan_values(tables)).collect()}
    assert len(report) == 9
    assert {name for name, counts in report.items() if counts == (0, 0, 0)} == {
        "title_crew.tconst", "title_crew.directors", "title_crew.writers"
    }
