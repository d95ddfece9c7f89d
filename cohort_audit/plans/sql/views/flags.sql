SELECT *, (score > pct / 100)::INTEGER AS flag, gender = 'M' AS male
FROM (SELECT model, gender, label, score, unnest(range(101))::INTEGER AS pct FROM scored_by_gender)
