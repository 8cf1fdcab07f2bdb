import numpy as np
from tests.comparison import assert_matches_statement, select
from viewcast.plans.revisions import refresh
from viewcast.plans.revisions.tables import LanguageTotals
from viewcast.sources.tables import read_table


def build_out_of_order_batches(spark, data_dir):
    revisions_df = read_table(spark, data_dir, "view_revisions")
    newer_df = revisions_df.filter("revised_at >= '2016-10-31'")
    older_df = revisions_df.filter("revised_at < '2016-10-31'")
    return [
        ("newer", newer_df),
        ("older", older_df),
        ("older", older_df),
        ("redelivered", older_df.filter("revision_id < 60")),
    ]


def test_totals_handle_out_of_order_and_duplicate_batches(spark, awkward_dir, tmp_path):
    totals = LanguageTotals(
        spark, str(tmp_path), read_table(spark, awkward_dir, "page_daily")
    )
    totals.create()
    assert totals.read().filter("old_views != new_views OR n_changed > 0").isEmpty()
    for name, batch_df in build_out_of_order_batches(spark, awkward_dir):
        totals.revise(name, batch_df)
    assert_matches_statement(totals.read(), "language_totals_refresh", awkward_dir)
