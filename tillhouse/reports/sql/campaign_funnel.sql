SELECT source,
       goal,
       count(*) FILTER (sound) AS sound_rows,
       count(*) FILTER (sound IS NOT TRUE) AS unsound_rows,
       sum(clicks) FILTER (sound) / nullif(sum(impressions) FILTER (sound), 0) AS click_rate,
       sum(conversions) FILTER (sound) / nullif(sum(clicks) FILTER (sound), 0) AS conversion_rate,
       sum(spend) FILTER (sound)::DOUBLE / nullif(sum(conversions) FILTER (sound), 0)
           AS cost_per_conversion
FROM (
    SELECT *,
           impressions > 0 AND spend > 0 AND clicks <= impressions AND conversions <= clicks
               AND revenue >= 0 AS sound
    FROM marketing_campaigns
)
GROUP BY source, goal
