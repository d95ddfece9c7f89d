SELECT * REPLACE (min(cutoff) OVER (PARTITION BY model, capacity_pct) AS cutoff)
FROM (SELECT model, capacity_pct, gender, count(*) AS n, count(*) FILTER (chosen) AS selected,
             sum(label)::BIGINT AS deaths,
             count(*) FILTER (chosen AND label = 1) AS deaths_selected, min(score) FILTER (chosen) AS cutoff
      FROM (SELECT *, row_number() OVER (PARTITION BY model, capacity_pct ORDER BY score DESC, prediction_id)
                      <= ceil(count(*) OVER (PARTITION BY model, capacity_pct) * capacity_pct / 100) AS chosen
            FROM (SELECT DISTINCT *, unnest([1, 5, 10, 20]) AS capacity_pct FROM scored_by_gender))
      GROUP BY ALL)
