"""Stored tag summaries against exact counts."""

from tagflow.jobs import approx
from tagflow.operators import panel as P
from tagflow.sources.tables import read_usage
from usage_rows import usage_df, usage_row


def test_every_range_is_close_to_the_exact_count(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = P.with_month(read_usage(spark, folder)).select("Month", "Tag_ID").distinct().collect()
    tags = {}
    for month, tag in rows:
        tags.setdefault(month, set()).update({tag} - {None})
    found = approx.active_tags_by_month_range(spark, folder).collect()
    assert {(r.From_Month, r.To_Month) for r in found} == {(a, b) for a in tags for b in tags if a <= b}
    for r in found:
        exact = len(set().union(*(t for m, t in tags.items() if r.From_Month <= m <= r.To_Month)))
        assert abs(r.Approx_Tags - exact) <= max(5, 0.05 * exact)


def test_a_delivery_adds_to_the_summaries(spark, tmp_path):
    table = str(tmp_path / "tags")
    first = [usage_row(str(i), "201609", "Car", 1, 0, 1) for i in range(20)] + [usage_row(None, "201610", "Car", 1, 0, 1)]
    late = [usage_row(str(i), "201609", "Car", 1, 0, 1) for i in range(15, 25)]
    for delivery in (first, late, late):
        approx.add_tag_sketches(usage_df(spark, delivery), table)
    found = {(r.From_Month, r.To_Month): r.Approx_Tags for r in approx.tags_by_month_range(spark.read.parquet(table)).collect()}
    assert found == {("201609", "201609"): 25, ("201609", "201610"): 25, ("201610", "201610"): 0}
