SELECT model, positives, negatives, auc, aupr FROM areas WHERE population = 'all'
