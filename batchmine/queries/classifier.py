"""Classifier training, inference and evaluation on ``labeled_lines``, ``labeled_docs`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from batchmine.functions.text import words
from batchmine.incremental.deliveries import iter_deliveries
from batchmine.incremental.model_merge import merge_documents, stored_model
from batchmine.jobs.classifier import run_all_stages, run_classification, run_training
from batchmine.operators.classifier import evaluation, linear, naive_bayes, tuning
from batchmine.operators.classifier.softmax import (
    SoftmaxModel,
    predict_softmax,
    train_softmax,
)
from batchmine.plans.workspace import new_scratch_path
from batchmine.queries.staging import create_scratch_store, stage_lines, stage_stream
from batchmine.sources import model_files
from batchmine.sources.labeled_text import documents_from_lines
from batchmine.sources.lines import read_lines
from batchmine.sources.tables import as_documents, load_table
from batchmine.streaming.classification import PREDICTIONS, start_classification


def classifier_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labeled text files and return the two saved model tables as one DataFrame."""
    work = new_scratch_path(spark, "classifier")
    run_training(
        spark,
        _stage_labeled_lines(spark, folder, work, "train"),
        f"{work}/model",
        f"{work}/rejects",
    )
    return model_files.load_model(spark, f"{work}/model", verify=False).as_table()


def classification_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test files with a saved model and return the written predictions."""
    work = new_scratch_path(spark, "classifier")
    run_training(
        spark,
        _stage_labeled_lines(spark, folder, work, "train"),
        f"{work}/model",
        f"{work}/training-rejects",
    )
    test_files = _stage_labeled_lines(spark, folder, work, "test")
    return run_classification(
        spark,
        f"{work}/model",
        test_files,
        f"{work}/result",
        rejects=f"{work}/test-rejects",
    )


def classifier_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file-based training, classification and evaluation pipeline and return the accuracy."""
    work = new_scratch_path(spark, "classifier")
    training_files, test_files = (
        _stage_labeled_lines(spark, folder, work, doc_set)
        for doc_set in ("train", "test")
    )
    return run_all_stages(
        spark, training_files, test_files, work, rejects=f"{work}/rejects"
    )


def read_labeled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse training and test lines into labels and terms, quarantining malformed lines."""
    lines = load_table(spark, folder, "labeled_lines")
    return documents_from_lines(
        lines, "line_text", rejects=new_scratch_path(spark, "rejects")
    )


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model fitted on the training lines and return the raw lines of its two output directories."""
    path = _train_and_save_model(spark, folder)
    counts_df, totals_df = (
        read_lines(spark, f"{path}/{name}").select(lit(name).alias("folder"), "value")
        for name in (model_files.TERM_COUNTS_FOLDER, model_files.LABEL_TOTALS_FOLDER)
    )
    return counts_df.unionByName(totals_df)


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load a saved model, validating that its two tables are consistent."""
    return model_files.load_model(
        spark, _train_and_save_model(spark, folder)
    ).as_table()


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the predictions for the test lines and read them back with an explicit schema."""
    documents = read_labeled_documents(spark, folder)
    path = new_scratch_path(spark, "result")
    model = naive_bayes.train_naive_bayes(documents.where("doc_set = 'train'"))
    test_df = documents.where("doc_set = 'test'").selectExpr(
        "line_id AS doc_id", "label", "terms"
    )
    model_files.write_predictions(naive_bayes.classify(test_df, model), path)
    return model_files.read_predictions(spark, path)


def labeled_terms(spark: SparkSession, folder: str) -> DataFrame:
    """List every term occurrence in the training documents with its label."""
    return naive_bayes.labeled_terms(_load_labeled_documents(spark, folder, "train"))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each training term per label."""
    return naive_bayes.term_counts(_load_labeled_documents(spark, folder, "train"))


def label_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training documents, term occurrences and distinct terms per label."""
    return naive_bayes.label_summary(_load_labeled_documents(spark, folder, "train"))


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Naive Bayes on the training documents and return the two model tables as one DataFrame."""
    return _train_model(spark, folder).as_table()


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every test document against every label."""
    return naive_bayes.score_documents(
        _load_documents(spark, folder, "test"), _train_model(spark, folder)
    )


def best_label(spark: SparkSession, folder: str) -> DataFrame:
    """Select the highest-scoring label for each test document."""
    return linear.select_best_label(score_documents(spark, folder))


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label for every labeled test document."""
    return naive_bayes.classify(
        _load_test_documents(spark, folder), _train_model(spark, folder)
    )


def classify_new_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label and confidence score for each unlabeled document."""
    unlabeled_df = _load_documents(spark, folder, "new").select("doc_id", "terms")
    return naive_bayes.classify(
        unlabeled_df, _train_model(spark, folder), confidence=True
    )


def classify_with_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the test documents using class priors estimated from the training set."""
    priors = naive_bayes.log_priors(_load_labeled_documents(spark, folder, "train"))
    return naive_bayes.classify(
        _load_test_documents(spark, folder), _train_model(spark, folder), priors=priors
    )


def classify_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of plain text using an 80/20 train/test split of ``documents``."""
    labeled_df = load_table(spark, folder, "documents").where(col("lang").isNotNull())
    documents = labeled_df.select(
        "doc_id", col("lang").alias("label"), words("text").alias("terms")
    )
    is_test = col("doc_id") % 5 == 0
    return naive_bayes.classify(
        documents.where(is_test),
        naive_bayes.train_naive_bayes(documents.where(~is_test)),
    )


def indicative_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's twenty most informative terms for each label."""
    return naive_bayes.indicative_terms(_train_model(spark, folder))


def discriminative_text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a softmax regression model, reload it, and classify the test documents."""
    path = new_scratch_path(spark, "softmax-model")
    train_softmax(_load_labeled_documents(spark, folder, "train")).save(path)
    return predict_softmax(
        _load_test_documents(spark, folder), SoftmaxModel.load(spark, path)
    )


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute classification accuracy on the test documents."""
    return evaluation.accuracy(classify(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted labels on the test documents."""
    return evaluation.confusion_matrix(classify(spark, folder))


def label_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 for each label."""
    return evaluation.precision_recall(classify(spark, folder))


def smoothing_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare test accuracy across five smoothing constants."""
    return tuning.smoothing_sweep(
        _load_labeled_documents(spark, folder, "train"),
        _load_test_documents(spark, folder),
    )


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate accuracy by five-fold cross-validation on the training documents."""
    return tuning.cross_validation(_load_labeled_documents(spark, folder, "train"))


def document_frequency_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Compare vocabulary size and test accuracy across minimum document frequency thresholds."""
    return tuning.min_document_frequency_sweep(
        _load_labeled_documents(spark, folder, "train"),
        _load_test_documents(spark, folder),
    )


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test accuracy after each batch of training documents."""
    return tuning.learning_curve(
        _load_labeled_documents(spark, folder, "train"),
        _load_test_documents(spark, folder),
    )


def model_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update a stored model with each batch of training documents."""
    store = create_scratch_store(spark, "model")
    for delivery_id, documents in iter_deliveries(
        _load_labeled_documents(spark, folder, "train")
    ):
        merge_documents(store, delivery_id, documents)
    return stored_model(store).as_table()


def stream_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model, then classify a stream of all documents outside the training set."""
    model_store = create_scratch_store(spark, "model")
    prediction_store = create_scratch_store(spark, "predictions")
    merge_documents(
        model_store, "training", _load_labeled_documents(spark, folder, "train")
    )
    stream_df = stage_stream(
        load_table(spark, folder, "labeled_docs").where(col("doc_set") != "train")
    )
    start_classification(
        as_documents(stream_df), prediction_store, stored_model(model_store)
    ).awaitTermination()
    return prediction_store.read(PREDICTIONS)


def _stage_labeled_lines(
    spark: SparkSession, folder: str, work: str, doc_set: str
) -> str:
    return stage_lines(
        load_table(spark, folder, "labeled_lines").where(col("doc_set") == doc_set),
        work,
        doc_set,
    )


def _train_and_save_model(spark: SparkSession, folder: str) -> str:
    path = new_scratch_path(spark, "model")
    training_df = read_labeled_documents(spark, folder).where("doc_set = 'train'")
    model_files.save_model(naive_bayes.train_naive_bayes(training_df), path)
    return path


def _load_documents(spark: SparkSession, folder: str, doc_set: str) -> DataFrame:
    return as_documents(load_table(spark, folder, "labeled_docs")).where(
        col("doc_set") == doc_set
    )


def _load_labeled_documents(
    spark: SparkSession, folder: str, doc_set: str
) -> DataFrame:
    return _load_documents(spark, folder, doc_set).where(col("label").isNotNull())


def _load_test_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _load_labeled_documents(spark, folder, "test").select(
        "doc_id", "label", "terms"
    )


def _train_model(spark: SparkSession, folder: str) -> naive_bayes.Model:
    return naive_bayes.train_naive_bayes(
        _load_labeled_documents(spark, folder, "train")
    )
