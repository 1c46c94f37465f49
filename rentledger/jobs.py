"""Registry of the jobs exposed by the CLI, keyed by name."""

from rentledger.models import anomalies, forecast, risk, valuation
from rentledger.plans import (
    analytics,
    archive,
    billing,
    changes,
    checks,
    closing,
    database,
    lifecycle,
    load,
    payables,
    payers,
    refresh,
    standard_costs,
    star,
    warehouse,
)
from rentledger.reports import (
    audits,
    collections,
    draws,
    parties,
    portfolio,
    profile,
    statements,
)
from rentledger.streaming import books, proposals, receivables

JOBS = {
    job.__name__: job
    for job in (
        load.load_erp_tables,
        load.load_standard_accounts,
        warehouse.deploy_warehouse,
        archive.store_titles_by_month,
        star.build_ledger_star,
        profile.profile_erp_tables,
        lifecycle.run_lease_lifecycle,
        lifecycle.originate_leases,
        lifecycle.propose_renewals,
        lifecycle.apply_renewals,
        lifecycle.cancel_leases,
        lifecycle.record_sales,
        lifecycle.property_status,
        lifecycle.cascade_delete_leases,
        billing.bill_rent_fees,
        billing.commission_installments,
        billing.resume_monthly_billing,
        payables.recurring_payables,
        payables.variable_payables,
        payables.revenue_tax,
        payables.append_payables_with_defaults,
        standard_costs.standard_payables,
        closing.close_books,
        closing.run_business_year,
        analytics.build_analytics_models,
        analytics.check_analytics_models,
        analytics.fato_financeiro,
        analytics.dre_mensal,
        analytics.dashboard_series,
        analytics.monthly_revenue,
        analytics.monthly_expenses,
        analytics.net_profit,
        analytics.stg_conta_receber,
        analytics.stg_conta_pagar,
        analytics.stg_contrato_locacao,
        analytics.open_titles_model_chain,
        checks.check_unique,
        checks.check_not_null,
        checks.check_accepted_values,
        checks.check_ranges,
        checks.check_date_order,
        checks.check_foreign_keys,
        changes.commit_receivable_batches,
        changes.merge_receivable_changes,
        changes.receivable_history,
        refresh.refresh_dre_incrementally,
        payers.approx_distinct_payers,
        database.summarize_ledger_in_database,
        statements.revenue_by_month,
        statements.ledger_preview,
        statements.revenue_metric,
        statements.dre_rollup,
        statements.dre_trends,
        statements.trial_balance,
        statements.daily_cash_flow,
        statements.accrual_to_cash_bridge,
        statements.property_profitability,
        statements.revenue_concentration,
        collections.titles_aging,
        collections.doubtful_debt_allowance,
        collections.person_statement,
        collections.collection_curves,
        collections.arrears_roll_rates,
        collections.late_payment_streaks,
        collections.approx_payment_delay_quantiles,
        audits.check_title_references,
        audits.check_title_status,
        audits.duplicate_payables,
        audits.duplicate_deals,
        audits.reconcile_rent_fees,
        audits.reconcile_commissions,
        audits.reconcile_tax,
        audits.fees_billed_after_sale,
        portfolio.expiring_leases,
        portfolio.overlapping_leases,
        portfolio.rent_roll_bridge,
        portfolio.owner_payouts,
        portfolio.occupancy_by_month,
        portfolio.vacancy_spells,
        portfolio.lease_cohort_retention,
        portfolio.agent_month_scorecard,
        parties.label_people,
        parties.supplier_name_groups,
        parties.related_party_groups,
        parties.resolve_duplicate_people,
        draws.assign_agents,
        draws.offer_properties_to_agents,
        draws.project_payment_dates,
        draws.sample_active_leases,
        risk.late_payment_model,
        risk.lease_cancellation_model,
        risk.payer_segments,
        valuation.property_holding_returns,
        valuation.rent_estimate_model,
        valuation.repeat_sales_index,
        forecast.dre_forecast,
        anomalies.ledger_anomaly_scores,
        books.stream_dre_mensal,
        books.stream_post_receivables,
        receivables.stream_validate_changes,
        receivables.stream_open_balances,
        proposals.stream_competing_proposals,
    )
}
