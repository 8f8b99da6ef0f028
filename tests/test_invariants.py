"""Cross-job invariants and reconciliation checks."""

from pyspark.sql import functions as F

from coverbook.jobs import lives, market, members, performance, staging
from coverbook.plans.ledger import filings
from coverbook.sources.tables import read_table
from tests.support import SAMPLE_MONTH, assert_rows, rows, session_settings


def total(df, expression):
    return df.agg(F.sum(F.expr(expression))).first()[0]


def test_total_lives_match_enrolment_row_count(spark, odd_dir):
    member_count = read_table(spark, odd_dir, "enrolment_raw").count()
    assert total(staging.insurer_sizes(spark, odd_dir), "total_vidas") == member_count
    assert total(members.lives_by_state(spark, odd_dir), "lives") == member_count
    pyramid = members.age_sex_pyramid(spark, odd_dir, month=SAMPLE_MONTH)
    assert total(pyramid, "female + male + unstated") == member_count


def test_reconciled_claims_match_dashboard_total(spark, odd_dir):
    dashboard = market.market_dashboard(spark, odd_dir)
    reconciliation = market.dashboard_reconciliation(spark, odd_dir).where(
        "measure = 'claims'"
    )
    reconciled_claims = total(
        reconciliation, "ledger_total - unregistered - other_modality + counted_again"
    )
    assert reconciled_claims == total(dashboard, "eventos_indenizaveis")


def test_lives_bridge_reconciles_opening_to_closing(spark, odd_dir):
    residual_expr = (
        "abs(opening_lives + appeared - vanished + gained - lost - closing_lives)"
    )
    assert total(lives.lives_movement_bridge(spark, odd_dir), residual_expr) == 0


def test_state_allocation_preserves_quarterly_revenue(spark, odd_dir):
    filed = filings(read_table(spark, odd_dir, "ledger_raw")).groupBy("data_trimestre")
    allocated = performance.state_revenue_allocation(spark, odd_dir).groupBy(
        "data_trimestre"
    )
    assert_rows(
        allocated.sum("revenue"), filed.agg(F.sum("revenue").cast("double")).collect()
    )


def test_dashboard_is_independent_of_partitioning(spark, odd_dir):
    baseline = rows(market.market_dashboard(spark, odd_dir))
    conf_overrides = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, conf_overrides):
        assert rows(market.market_dashboard(spark, odd_dir)) == baseline
