WITH dated AS (
    SELECT model, gender, score, least(floor(10 * score), 9) AS own_bin,
           date_trunc('quarter', scored_at)::DATE AS quarter,
           year(scored_at) = min(year(scored_at)) OVER (PARTITION BY model, gender) AS in_baseline
    FROM decisions
    WHERE gender IN ('M', 'F') AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), shares AS (
    SELECT model, gender, if(in_baseline, NULL, quarter) AS period, bin, count(*) AS n, avg(score) AS mean_score,
           (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS share
    FROM (SELECT *, unnest(range(10)) AS bin FROM dated)
    GROUP BY ALL
)
SELECT model, gender, a.period AS quarter, a.n, b.n AS baseline_n, max(a.mean_score) AS mean_score,
       sum((a.share - b.share) * ln(a.share / b.share)) AS psi
FROM shares a JOIN shares b USING (model, gender, bin)
WHERE a.period IS NOT NULL AND b.period IS NULL
GROUP BY ALL
