SELECT report, row_count, coalesce(total, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'overview_kpis' AS report, count(*) AS row_count, sum(total_revenue) AS total
    FROM {{overview_kpis}}
    UNION ALL
    SELECT 'risk_distribution', count(*), sum(customers)::BIGINT FROM {{risk_distribution}}
    UNION ALL
    SELECT 'ranked_risk_table', count(*), sum(total_spent) FROM {{ranked_risk_table}}
    UNION ALL
    SELECT 'revenue_by_category', count(*), sum(total_revenue) FROM {{revenue_by_category}}
    UNION ALL
    SELECT 'revenue_by_city', count(*), sum(total_revenue) FROM {{revenue_by_city}}
    UNION ALL
    SELECT 'marketing_roas', count(*), sum(total_revenue) FROM {{marketing_roas}}
    UNION ALL
    SELECT 'support_summary', count(*), sum(ticket_count)::BIGINT FROM {{support_summary}}
)
