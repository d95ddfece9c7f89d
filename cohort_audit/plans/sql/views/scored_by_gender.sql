SELECT * FROM scored WHERE gender IN ('M', 'F')
