SELECT * FROM judged WHERE label = 1 AND gender IN ('M', 'F')
