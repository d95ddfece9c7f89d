SELECT * FROM decisions WHERE label IN (0, 1) AND prediction IN (0, 1)
