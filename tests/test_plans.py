"""Physical plans: what a job does at scale, checked on the sf0.001 tables."""

from tests.conftest import data_root
from textloom.model.classifier import TextClassifierModel
from textloom.plans import evaluation, labels, modeling, subsets, tokens


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_does_not_shuffle(spark):
    root = data_root("sf0.001")
    model = TextClassifierModel.load(spark, modeling.trained_model_dir(spark, root))
    cores = spark.sparkContext.defaultParallelism
    rows = spark.read.parquet(f"{root}/test_texts.parquet").repartition(cores)
    plan = _plan(model.scores(rows))
    # Only the input's own round-robin exchange: scoring adds none.
    assert plan.count("Exchange") == 1 and "RoundRobinPartitioning" in plan
    assert "PythonMapInArrow" in plan or "MapInArrow" in plan


def test_capped_sample_limits_before_the_shuffle(spark):
    plan = _plan(subsets.sample_per_class(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_label_ranks_scan_the_rows_once(spark):
    root = data_root("sf0.001")
    for df in (labels.label_vocabulary(spark, root), labels.label_distribution(spark, root)):
        assert _plan(df).count("Scan parquet") == 1


def test_native_token_jobs_have_no_python(spark):
    root = data_root("sf0.001")
    for df in (tokens.pad_fixed(spark, root), tokens.token_lengths(spark, root), evaluation.eval_metrics(spark, root)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(tokens.token_lengths(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<row_pos:bigint,text:string>" in plan
