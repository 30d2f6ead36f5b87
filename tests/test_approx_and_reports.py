"""Approximate queries against exact brute force, profiles, the CSV round
trip, end-to-end reports and the churn model's held-out quality."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from retailscope.plans import churn, prediction, rfm, transactions
from retailscope.sources.tables import CHURN_CUSTOMERS, load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _within_distinct_bound(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


def _rank_ok(values, v, q, slack):
    """Some rank of value ``v`` in sorted ``values`` lies within ``slack`` of ``q x n``."""
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - slack <= target <= hi + slack and v in values


def test_approx_amount_quantiles_by_location(spark, source):
    got = transactions.approx_amount_quantiles_by_location_job(spark, source).collect()
    txns = load(spark, source, "bank_transactions").toPandas()
    txns = txns[txns["transaction_amount_inr"].notna()]
    txns["loc"] = txns["cust_location"].str.strip()
    groups = {k: sorted(g["transaction_amount_inr"]) for k, g in txns.groupby("loc", dropna=False)}
    groups = {(None if isinstance(k, float) and math.isnan(k) else k): v for k, v in groups.items()}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.location]
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals) + 1), (r.location, q, v)


def test_churn_by_balance_approx(spark, source):
    got = {r.exited: r for r in churn.churn_by_balance_approx_job(spark, source).collect()}
    exact = {r.exited: r for r in churn.churn_by_balance_job(spark, source).collect()}
    customers = load(spark, source, "churn_customers").toPandas()
    customers = customers[customers["balance"].notna() & customers["exited"].notna()]
    for e, r in got.items():
        vals = sorted(customers.loc[customers["exited"] == e, "balance"])
        assert r.n == exact[e].n == len(vals)
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals) + 1)
        iqr = r.q3 - r.q1
        inside = [x for x in vals if r.q1 - 1.5 * iqr <= x <= r.q3 + 1.5 * iqr]
        assert r.whisker_lo == min(min(inside, default=r.q1), r.q1)
        assert r.whisker_hi == max(max(inside, default=r.q3), r.q3)
        assert r.n_outliers == sum(1 for x in vals if x < r.whisker_lo or x > r.whisker_hi)


def test_approx_rfm_scores_close_to_exact(spark, source):
    exact = {r.customer_id: r for r in rfm.rfm_scores_job(spark, source).collect()}
    approx = {r.customer_id: r for r in rfm.approx_rfm_scores_job(spark, source).collect()}
    assert set(exact) == set(approx)
    for cid, a in approx.items():
        e = exact[cid]
        for c in ("rfm_recency", "rfm_frequency", "rfm_monetary"):
            assert 1 <= a[c] <= 5 and abs(a[c] - e[c]) <= 1
        assert a.rfm_cell == f"{a.rfm_recency}{a.rfm_frequency}{a.rfm_monetary}"


def test_null_profiles(spark, source):
    txns = load(spark, source, "bank_transactions")
    pdf = txns.toPandas()
    got = {r.column_name: (r.dtype, r.null_count) for r in transactions.transaction_null_profile(txns).collect()}
    assert list(got) == txns.columns
    for c in txns.columns:
        assert got[c][1] == int(pdf[c].isna().sum())
    assert got["cust_account_balance"][0] == "decimal(18,2)" and got["transaction_date"][0] == "date"
    customers = load(spark, source, "churn_customers")
    cp = customers.toPandas()
    prof = {r.column_name: (r.dtype, r.missing) for r in churn.churn_column_profile(customers).collect()}
    assert len(prof) == 14 and prof["has_cr_card"][0] == "int" and prof["balance"][0] == "double"
    assert prof["balance"][1] == int(cp["balance"].isna().sum())


def test_churn_csv_round_trip(spark, source, tmp_path):
    customers = load(spark, source, "churn_customers")
    churn.churn_csv_export(customers, str(tmp_path / "csv"))
    back = churn.churn_csv_load(spark, str(tmp_path / "csv"))
    assert back.schema == CHURN_CUSTOMERS
    want = customers.withColumn("balance", F.when(~F.isnan("balance"), F.col("balance")))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_reads_missing_tokens(spark, tmp_path):
    # A made-up export with every kind of missing-value token.
    path = tmp_path / "tokens.csv"
    path.write_text("row_number,customer_id,surname,credit_score,geography,gender,age,tenure,balance,"
                    "num_of_products,has_cr_card,is_active_member,estimated_salary,exited\n"
                    '1,15,"Dürr, Jr.",600,,Male,NA,3,nan,1,1,0,1000.5,1\n'
                    '2,16,"  Ng  ",700,Spain,,41,NaN,0.0,2,0,1,,0\n')
    rows = churn.churn_csv_load(spark, str(path)).orderBy("row_number").collect()
    assert rows[0].surname == "Dürr, Jr." and rows[0].geography is None and rows[0].age is None
    assert rows[0].balance is None and rows[1].tenure is None and rows[1].estimated_salary is None
    assert rows[1].surname == "  Ng  " and rows[1].balance == 0.0


def test_rfm_segments_end_to_end(spark, source):
    segs = rfm.rfm_segments_job(spark, source)
    rows = segs.collect()
    cells = [r.rfm_cell for r in rows]
    assert cells == sorted(cells, reverse=True)
    assert all(r.rfm_segment != rfm.OTHER_SEGMENT for r in rows)
    for r in rows:
        assert r.rfm_cell in rfm.SEGMENT_CELLS[r.rfm_segment]
    counts = rfm.rfm_segment_counts_job(spark, source).collect()
    assert sum(r.customers for r in counts) == len(rows)
    raw = load(spark, source, "bank_transactions")
    clean = transactions.clean_transactions(raw)
    assert sum(r.transactions for r in counts) == clean.count()
    # The audits and the cleaned log the job writes equal their standalone computations.
    assert [tuple(r) for r in spark.table("bank_audit_birth_date_range").collect()] == \
        [tuple(r) for r in transactions.birth_date_range(raw).collect()]
    assert spark.table("bank_clean_transactions").exceptAll(clean).count() == 0
    assert clean.exceptAll(spark.table("bank_clean_transactions")).count() == 0


def test_churn_factor_report(spark, source):
    report = churn.churn_factor_report_job(spark, source)
    rates = churn.churn_factor_rates_job(spark, source)
    body = report.filter(F.col("factor") != "overall")
    assert body.exceptAll(rates).count() == 0 and rates.exceptAll(body).count() == 0
    overall = report.filter(F.col("factor") == "overall").first()
    dist = {r.exited: r.n for r in churn.churn_distribution_job(spark, source).collect()}
    assert (overall.retained, overall.churned) == (dist.get(0, 0), dist.get(1, 0))


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs (ties count half)."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_prediction_scores_held_out_customers(spark, data_dir, tmp_path):
    # The quality bar applies from 1,000 held-out customers on: the sf0.1 export.
    source = os.path.join(data_dir, "sf0.1")
    customers = load(spark, source, "churn_customers")
    scored = prediction.churn_prediction(customers, str(tmp_path / "model"))
    rows = scored.collect()
    assert all(r.customer_id % 5 == 0 and 0.0 <= r.churn_probability <= 1.0 for r in rows)
    held = customers.filter(F.col("customer_id") % 5 == 0)
    assert len(rows) == held.count() >= 1000
    labels = {r.customer_id: r.exited for r in held.collect()}
    auc = _auc([(r.churn_probability, labels[r.customer_id]) for r in rows])
    assert auc >= 0.72, auc
    reloaded = prediction.score_customers(prediction.PipelineModel.load(str(tmp_path / "model")), held)
    assert reloaded.count() == len(rows)


def test_churn_prediction_after_an_observed_query(spark, data_dir, tmp_path):
    # A session that has used observe() must still score: the model that
    # scores is the one loaded back, without a training summary.
    source = os.path.join(data_dir, "sf0.01")
    customers = load(spark, source, "churn_customers")
    seen = Observation("rows")
    customers.observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == customers.count()
    scored = prediction.churn_prediction(customers, str(tmp_path / "model"))
    assert scored.count() == customers.filter(F.col("customer_id") % 5 == 0).count()
