SELECT *, (tp * (100 - threshold_pct) - fp * threshold_pct) / (n * (100 - threshold_pct)) AS net_benefit,
    (deaths * (100 - threshold_pct) - (n - deaths) * threshold_pct) / (n * (100 - threshold_pct)) AS net_benefit_all,
    net_benefit > greatest(net_benefit_all, 0) AS helps
FROM (SELECT model, gender, k::INTEGER AS threshold_pct, count(*) AS n, count(*) FILTER (label = 1) AS deaths,
        count(*) FILTER (label = 1 AND score > k / 100) AS tp, count(*) FILTER (label = 0 AND score > k / 100) AS fp
    FROM scored_by_gender, range(1, 100) AS percents(k) GROUP BY ALL)
