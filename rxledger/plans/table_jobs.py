"""Jobs over the claims tables that return their result without writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import directory as d
from rxledger.operators import metrics as m
from rxledger.operators import price_levels as pl
from rxledger.operators import pricing as p
from rxledger.operators import quantities as q
from rxledger.operators import quarantine as qr
from rxledger.operators import reversals as r
from rxledger.operators import sketches as s
from rxledger.operators import timeline as tl
from rxledger.operators import validity as v
from rxledger.operators import versions as vs
from rxledger.sources.claim_files import ingest_pharmacy_files
from rxledger.sources.tables import ClaimTables, read_claims, read_directory, read_reversals, read_table


def invalid_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.invalid_claims(read_claims(spark, tables_dir))


def valid_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.valid_claims(read_claims(spark, tables_dir))


def known_pharmacy_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.known_pharmacy_claims(read_claims(spark, tables_dir), read_directory(spark, tables_dir))


def unlisted_pharmacy_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.unlisted_pharmacy_claims(read_claims(spark, tables_dir), read_directory(spark, tables_dir))


def claims_without_invalid_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.claims_without_invalid_ids(read_claims(spark, tables_dir))


def listed_pharmacies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.listed_pharmacies(read_directory(spark, tables_dir))


def chain_memberships_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.chain_memberships(read_directory(spark, tables_dir))


def multi_chain_pharmacies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.multi_chain_pharmacies(read_directory(spark, tables_dir))


def chain_overlap_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return d.chain_overlap_groups(read_directory(spark, tables_dir))


def claim_reversal_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.claim_reversal_matches(read_claims(spark, tables_dir), read_reversals(spark, tables_dir))


def masked_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.masked_claims(read_claims(spark, tables_dir), read_reversals(spark, tables_dir))


def reversed_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.reversed_claims(read_claims(spark, tables_dir), read_reversals(spark, tables_dir))


def orphan_reversals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.orphan_reversals(read_reversals(spark, tables_dir), read_claims(spark, tables_dir))


def reversal_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.reversal_counts(read_reversals(spark, tables_dir))


def reversals_before_claim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.reversals_before_claim(read_reversals(spark, tables_dir), read_claims(spark, tables_dir))


def reversal_lag_by_drug_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.reversal_lag_by_drug(read_claims(spark, tables_dir), read_reversals(spark, tables_dir))


def reversed_claim_rebills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.reversed_claim_rebills(read_claims(spark, tables_dir), read_reversals(spark, tables_dir))


def reversal_development_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return tl.reversal_development(t.claims, t.reversals, t.directory)


def standardized_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v.standardized_claims(read_claims(spark, tables_dir), read_directory(spark, tables_dir))


def billable_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.billable_claims(t.claims, t.reversals, t.directory)


def claim_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.claim_totals(t.claims, t.reversals, t.directory)


def claim_metrics_distinct_reversals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.claim_metrics_distinct_reversals(t.claims, t.reversals, t.directory)


def files_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.files_per_key(read_claims(spark, tables_dir), read_directory(spark, tables_dir))


def pharmacy_monthly_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.pharmacy_monthly_metrics(t.claims, t.reversals, t.directory)


def drug_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.drug_metrics(t.claims, t.reversals, t.directory)


def chain_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.chain_totals(t.claims, t.reversals, t.directory)


def pharmacy_top_drugs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.pharmacy_top_drugs(t.claims, t.reversals, t.directory)


def metric_report_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    fresh = m.claim_metrics(t.claims, t.reversals, t.directory)
    return m.metric_report_drift(fresh, read_table(spark, tables_dir, "metric_reports"))


def batch_unit_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return m.batch_unit_prices(read_table(spark, tables_dir, "batch_totals"))


def batch_totals_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return m.batch_totals_drift(read_table(spark, tables_dir, "batch_totals"), t.claims, t.reversals, t.directory)


def chain_price_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return p.chain_price_list(read_table(spark, tables_dir, "metric_reports"), read_directory(spark, tables_dir))


def first_per_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = p.chain_price_list(read_table(spark, tables_dir, "metric_reports"), read_directory(spark, tables_dir))
    return p.first_per_price(prices)


def lowest_prices_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prices = p.chain_price_list(read_table(spark, tables_dir, "metric_reports"), read_directory(spark, tables_dir))
    return p.lowest_prices_ranked(p.first_per_price(prices))


def cheapest_chain_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return p.cheapest_chain_averages(t.claims, t.reversals, t.directory)


def chain_switch_savings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return p.chain_switch_savings(t.claims, t.reversals, t.directory)


def pharmacy_price_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return pl.pharmacy_price_levels(t.claims, t.reversals, t.directory)


def directory_delivery_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare newly delivered pharmacy files with the directory in use."""
    t = ClaimTables.load(spark, tables_dir)
    delivered = ingest_pharmacy_files(read_table(spark, tables_dir, "pharmacy_files"))
    return d.directory_delivery_review(t.directory, delivered, t.claims, t.reversals)


def chain_drug_price_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return p.chain_drug_price_rollup(t.claims, t.reversals, t.directory)


def reverted_share_by_chain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return p.reverted_share_by_chain(t.claims, t.reversals, t.directory)


def drug_monthly_unit_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = ClaimTables.load(spark, tables_dir)
    return p.drug_monthly_unit_prices(t.claims, t.reversals, t.directory)


def price_outlier_claims_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return p.price_outlier_claims(read_claims(spark, tables_dir))


def prescribed_quantity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.prescribed_quantity_counts(read_claims(spark, tables_dir))


def top_quantities_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.top_quantities_ranked(q.prescribed_quantity_counts(read_claims(spark, tables_dir)))


def quarantine_file_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qr.quarantine_file_summary(read_claims(spark, tables_dir), read_directory(spark, tables_dir))


def approx_claims_per_drug_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.approx_claims_per_drug(read_claims(spark, tables_dir))


def approx_distinct_pharmacies_per_drug_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.approx_distinct_pharmacies_per_drug(read_claims(spark, tables_dir))


def approx_quantity_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.approx_quantity_quantiles(read_claims(spark, tables_dir))


def approx_top_quantities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return s.approx_top_quantities(read_claims(spark, tables_dir))


def daily_claim_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.daily_claim_volume(read_claims(spark, tables_dir))


def weekly_drug_fills_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.weekly_drug_fills(read_claims(spark, tables_dir))


def late_arrivals_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.late_arrivals_by_file(read_claims(spark, tables_dir))


def duplicate_claim_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vs.duplicate_claim_ids(read_claims(spark, tables_dir))


def id_case_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vs.id_case_conflicts(read_claims(spark, tables_dir), read_reversals(spark, tables_dir))
