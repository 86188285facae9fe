"""Jobs over a folder in which one table is missing, and tags on stored tables."""

from __future__ import annotations

from strata.plans import jobs
from strata.session import workspace_for
from strata.sources.tables import ENTITIES
from strata.sources.warehouse import Warehouse


def test_only_jobs_that_read_a_missing_table_notice(spark, data_root, scratch):
    for e in ENTITIES:
        if e != "payments":
            spark.read.parquet(f"{data_root}/sf0.001/bronze_{e}.parquet").write.parquet(f"{scratch}/bronze_{e}.parquet")
    assert jobs.stg_orders(spark, scratch).count() > 0
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.run_summary(spark, scratch).collect()}
    assert counts["BRONZE", "PAYMENTS"] == counts["SILVER", "STG_PAYMENTS"] == -1
    assert counts["BRONZE", "ORDERS"] > 0 and counts["SILVER", "STG_SHIPMENTS"] > 0
    stored = {(r.table_schema, r.table_name): r for r in jobs.table_inventory(spark, scratch).collect()}
    assert stored["BRONZE", "PAYMENTS"].row_count == stored["BRONZE", "PAYMENTS"].bytes == 0
    assert stored["BRONZE", "ORDERS"].row_count == counts["BRONZE", "ORDERS"] and stored["BRONZE", "ORDERS"].bytes > 0


def test_stored_feeds_carry_their_table_tags(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tags = [r for r in jobs.tag_tables(spark, folder).collect() if (r.object_schema, r.object_name) == ("BRONZE", "ORDERS")]
    assert tags
    wh = Warehouse(spark, workspace_for(spark, folder))
    found = wh.table_properties("bronze", "orders")
    assert {f"tag.{r.tag_name}": r.tag_value for r in tags}.items() <= found.items()
    assert spark.table(wh.catalog_name("bronze", "orders")).count() == jobs.read_table(spark, folder, "bronze_orders").count()


def test_tags_follow_the_wanted_ones_on_every_publication(spark, scratch):
    wh, other = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    wh.publish(spark.range(2), "silver", "tagged_rows", "a")
    wh.tag_tables({("silver", "tagged_rows"): {"OWNER": "sales", "NOTE": "it's \\ new"}, ("gold", "later"): {"OWNER": "finance"}})

    def tags(layer: str, table: str) -> dict[str, str]:
        return {k: v for k, v in wh.table_properties(layer, table).items() if k.startswith("tag.")}

    assert tags("silver", "tagged_rows") == {"tag.OWNER": "sales", "tag.NOTE": "it's \\ new"}
    assert tags("gold", "later") == {}
    wh.publish(spark.range(5), "silver", "tagged_rows", "b")
    wh.publish(spark.range(3), "gold", "later", "b")
    other.publish(spark.range(9), "silver", "tagged_rows", "a")
    assert spark.table(wh.catalog_name("silver", "tagged_rows")).count() == 5
    assert tags("silver", "tagged_rows")["tag.OWNER"] == "sales" and tags("gold", "later") == {"tag.OWNER": "finance"}
    for _ in range(2):
        wh.tag_tables({("silver", "tagged_rows"): {"OWNER": "support"}})
        assert tags("silver", "tagged_rows") == {"tag.OWNER": "support"} and tags("gold", "later") == {}
    wh.tag_tables({})
    assert tags("silver", "tagged_rows") == {}
