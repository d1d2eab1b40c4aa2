WITH totals AS (
    SELECT d.source,
           sum(f.spend)::DECIMAL(28, 2) AS total_spend,
           sum(f.revenue)::DECIMAL(28, 2) AS total_revenue
    FROM marketing_campaigns f JOIN marketing_campaigns d USING (campaign_id)
    GROUP BY d.source
),
ratios AS (
    -- Whole-number division to thousandths keeps the rounding exact.
    SELECT *,
           round(
               ((total_revenue * 100000)::HUGEINT // nullif(total_spend * 100, 0)::HUGEINT)
                   ::DECIMAL(28, 0) * 0.001,
               2
           )::DECIMAL(28, 2) AS roas
    FROM totals
)
SELECT *, row_number() OVER (ORDER BY roas DESC NULLS FIRST, source NULLS FIRST)::INTEGER AS rank_no
FROM ratios
