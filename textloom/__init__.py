"""Supervised text classification as Spark jobs.

Read labelled and unlabelled text tables (or raw CSV deliveries), build label
vocabularies, sample, tokenize and pad, train a softmax head or a low-rank
adapter over frozen text features with per-epoch checkpoints, evaluate
accuracy, weighted F1 and cross-entropy, and score new text into ``id,label``
submissions.  Every step is a DataFrame operation; Python only runs inside
Arrow-batched tasks where numpy does the model arithmetic.
"""

__version__ = "0.1.0"
