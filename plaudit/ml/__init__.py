"""Feature extraction, classifiers, validation and hyperparameter search.

Both model families are linear in a review's features, so each model is stored as a table of terms and
scored with a join. The vocabulary therefore does not need to fit on a single machine.
"""
