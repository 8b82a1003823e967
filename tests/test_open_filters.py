"""Standard runs of the browsing queries cover all stored rows, and each filter narrows them."""

import os
from datetime import date

from campaign_lens.operators import overrides
from campaign_lens.plans import  structuring
from campaign_lens.plans.context import RunContext

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_whole_ledger_is_listed(spark):
    ledger = RunContext(spark, ROOT).tables.manual_overrides
    assert structuring.override_ledger_search_run(spark, ROOT).count() == ledger.count()
    query = overrides.LedgerQuery(from_date=date(2024, 1, 1), q="reconciliation")
    assert 0 < overrides.override_ledger_search(ledger, query).count() < ledger.count()
