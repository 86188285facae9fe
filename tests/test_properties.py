"""Properties: change feeds replay exactly, and results do not depend on partitioning.

Rows generated here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.context import RunContext
from strata.operators import changes, gold, silver
from strata.sources.tables import Bronze, ddl, load_bronze
from tests.compare import normalise

ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.just(1),
    st.none(),
    st.sampled_from(["PENDING", "SHIPPED", None]),
    st.just("web"),
    st.sampled_from([Decimal("1.00"), Decimal("2.50")]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=st.lists(ROW, max_size=8), new=st.lists(ROW, max_size=8))
def test_change_feed_replays_old_into_new(spark, old, new):
    cols = ddl("orders")
    feed = changes.change_feed(spark.createDataFrame(old, cols), spark.createDataFrame(new, cols)).collect()
    bag = Counter(old)
    for r in feed:
        row = tuple(r)[2:]
        if r["action"] == "INSERT":
            bag[row] += 1
        else:
            assert bag[row] > 0
            bag[row] -= 1
    assert +bag == Counter(new)
    keys_ins = {tuple(r)[2] for r in feed if r["action"] == "INSERT"}
    keys_del = {tuple(r)[2] for r in feed if r["action"] == "DELETE"}
    for r in feed:
        key = tuple(r)[2]
        assert r["is_update"] == (key is not None and key in keys_ins and key in keys_del)


def _gold_rows(bronze: Bronze, name: str):
    ctx = RunContext()
    df = gold.build_gold(silver.build_silver(bronze, ctx.as_of), ctx.as_of)[name]
    return normalise([tuple(r) for r in df.collect()])


def test_results_do_not_depend_on_partitioning(spark, data_root):
    b = load_bronze(spark, f"{data_root}/odd")
    one = Bronze(**{e: df.coalesce(1) for e, df in b.tables().items()})
    many = Bronze(**{e: df.repartition(13) for e, df in b.tables().items()})
    for name in ("fact_sales", "dim_customers", "dim_products", "fact_daily_revenue"):
        assert _gold_rows(one, name) == _gold_rows(many, name), name
