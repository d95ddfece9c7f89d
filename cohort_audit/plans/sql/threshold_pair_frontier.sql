WITH options AS (
    SELECT model, male, pct, count(*) FILTER (flag <> label) AS errors, sum(flag * label) AS tp, sum(label) AS died
    FROM flags GROUP BY ALL HAVING died > 0
), pairs AS (
    SELECT model, m.pct AS pct_m, f.pct AS pct_f, m.errors + f.errors AS wrong,
           abs(m.tp * f.died - f.tp * m.died) AS apart, apart / (m.died * f.died) AS gap
    FROM options m JOIN options f USING (model)
    WHERE m.male AND NOT f.male
    QUALIFY row_number() OVER (PARTITION BY model, wrong ORDER BY apart, pct_m, pct_f) = 1
)
SELECT model, pct_m, pct_f, wrong AS errors, gap
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.model = p.model AND q.wrong < p.wrong AND q.apart <= p.apart)
