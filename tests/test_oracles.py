"""Every deterministic job against its equivalent SQL, on two data sizes."""

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from textloom.plans import cleaning as C
from textloom.plans import evaluation as E
from textloom.plans import labels as L
from textloom.plans import subsets as S
from textloom.plans import tokens as T

CASES = [
    (C.settle_labels, C.SETTLE_LABELS_SQL),
    (L.as_text_labels, L.AS_TEXT_LABELS_SQL),
    (L.missing_text_fill, L.MISSING_TEXT_FILL_SQL),
    (L.label_vocabulary, L.LABEL_VOCABULARY_SQL),
    (L.encode_train_labels, L.ENCODE_TRAIN_LABELS_SQL),
    (L.encode_dev_labels, L.ENCODE_DEV_LABELS_SQL),
    (L.encode_dev_labels_drop, L.ENCODE_DEV_LABELS_DROP_SQL),
    (L.unseen_dev_labels, L.UNSEEN_DEV_LABELS_SQL),
    (L.label_distribution, L.LABEL_DISTRIBUTION_SQL),
    (L.split_summary, L.SPLIT_SUMMARY_SQL),
    (L.split_label_counts, L.SPLIT_LABEL_COUNTS_SQL),
    (L.missing_value_report, L.MISSING_VALUE_REPORT_SQL),
    (L.dev_train_overlap, L.DEV_TRAIN_OVERLAP_SQL),
    (E.argmax_predictions, E.ARGMAX_PREDICTIONS_SQL),
    (E.eval_accuracy, E.EVAL_ACCURACY_SQL),
    (E.eval_cross_entropy, E.EVAL_CROSS_ENTROPY_SQL),
    (E.class_report, E.CLASS_REPORT_SQL),
    (E.confusion_counts, E.CONFUSION_COUNTS_SQL),
    (E.eval_weighted_f1, E.EVAL_WEIGHTED_F1_SQL),
    (E.eval_metrics, E.EVAL_METRICS_SQL),
    (E.training_history, E.TRAINING_HISTORY_SQL),
    (E.best_epoch, E.BEST_EPOCH_SQL),
    (E.decode_predictions, E.DECODE_PREDICTIONS_SQL),
    (E.best_epoch_predictions, E.BEST_EPOCH_PREDICTIONS_SQL),
    (E.eval_rows_quality, E.EVAL_ROWS_QUALITY_SQL),
    (E.run_label_map_check, E.RUN_LABEL_MAP_CHECK_SQL),
    (T.tokenize_words, T.TOKENIZE_WORDS_SQL),
    (T.token_lengths, T.TOKEN_LENGTHS_SQL),
    (T.token_ids_hashed, T.TOKEN_IDS_HASHED_SQL),
    (T.truncate_ids, T.TRUNCATE_IDS_SQL),
    (T.pad_fixed, T.PAD_FIXED_SQL),
    (T.truncation_report, T.TRUNCATION_REPORT_SQL),
    (T.assign_batches, T.ASSIGN_BATCHES_SQL),
    (T.pad_to_longest, T.PAD_TO_LONGEST_SQL),
    (T.batch_padding_cost, T.BATCH_PADDING_COST_SQL),
    (T.encode_corpus, T.ENCODE_CORPUS_SQL),
    (S.dev_head, S.DEV_HEAD_SQL),
    (S.subset_label_counts, S.SUBSET_LABEL_COUNTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, sf):
    root = data_root(sf)
    assert_same(job(spark, root), root, sql)
