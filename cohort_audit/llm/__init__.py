"""Prepare text corpora for training language models. Nothing else in the library depends on this package.

``language``         language identification
``quality``          text quality scoring
``near_duplicates``  near-duplicate document clustering
``exact_repeats``    exact duplicate byte substring detection
``passages``         near-duplicate passage detection across documents
``contamination``    test set contamination detection in training documents
``mixing``           sampling to target mixture weights
``token_counts``     token counting
``tool_calls``       normalization of tool-use conversations to canonical JSON
``neighbours``       nearest neighbour search over embeddings
``jobs``             jobs that run each of these on a directory of tables
"""

from cohort_audit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
