SELECT * EXCLUDE (tuned_on) FROM cutoffs WHERE tuned_on = 'all'
