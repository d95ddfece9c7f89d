SELECT * FROM featurized WHERE label IN (0, 1)
