"""Training, scoring, selection, correction and explanation of the MLlib mortality classifiers."""
