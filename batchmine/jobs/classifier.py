"""Training, classification and evaluation stages that exchange data through files. Reruns overwrite the output."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from batchmine.operators.classifier.evaluation import accuracy
from batchmine.operators.classifier.naive_bayes import classify, train_naive_bayes
from batchmine.sources.filesystem import (
    ARGUMENTS_FILE,
    HadoopFileSystem,
    resolve_save_mode,
)
from batchmine.sources.labeled_text import (
    read_labeled_documents,
    store_labeled_documents,
)
from batchmine.sources.model_files import (
    load_model,
    model_folders,
    read_predictions,
    save_model,
    write_predictions,
)


def run_training(
    spark: SparkSession, training_path: str, model_path: str, rejects: str | None = None
) -> None:
    """Train a Naive Bayes model on labeled text files and save its term counts and label totals."""
    mode = resolve_save_mode(
        spark, [training_path], [*model_folders(model_path), rejects], overwrite=True
    )
    save_model(
        train_naive_bayes(read_labeled_documents(spark, training_path, rejects, mode)),
        model_path,
        mode,
    )


def run_classification(
    spark: SparkSession,
    model_path: str,
    test_path: str,
    result_path: str,
    smoothing: float = 1.0,
    rejects: str | None = None,
) -> DataFrame:
    """Classify each test line with a saved model, and write the actual label, predicted label and score."""
    mode = resolve_save_mode(
        spark,
        [*model_folders(model_path), test_path],
        [result_path, rejects],
        overwrite=True,
    )
    model = load_model(spark, model_path)
    documents = store_labeled_documents(spark, test_path, rejects, mode)
    write_predictions(classify(documents, model, smoothing), result_path, mode)
    return read_predictions(spark, result_path)


def run_evaluation(spark: SparkSession, result_path: str) -> DataFrame:
    """Compute the accuracy of saved predictions."""
    return accuracy(read_predictions(spark, result_path))


def run_all_stages(
    spark: SparkSession,
    training_path: str,
    test_path: str,
    work_path: str,
    smoothing: float = 1.0,
    rejects: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Train, classify and evaluate, saving the model and predictions under one working directory.

    Training and classification write a manifest of their arguments and inputs to their output
    directories on completion. With ``resume``, a stage is skipped if its manifest still matches.
    """
    fs = HadoopFileSystem(spark)
    model_path = f"{work_path}/model"
    result_path = f"{work_path}/result"

    def run_stage(
        job: Callable[..., object],
        inputs: Sequence[str],
        outputs: Sequence[str],
        *args: object,
    ) -> None:
        manifest = json.dumps(
            {"arguments": args, "inputs": [fs.stamp(path) for path in inputs]}
        )
        manifest_paths = [f"{output}/{ARGUMENTS_FILE}" for output in outputs]
        if not (
            resume
            and all(
                fs.exists(path) and fs.read(path) == manifest for path in manifest_paths
            )
        ):
            job(spark, *args)
            for path in manifest_paths:
                fs.publish(path, manifest)

    model_dirs = model_folders(model_path)
    run_stage(
        run_training,
        [training_path],
        model_dirs,
        training_path,
        model_path,
        rejects and f"{rejects}/training",
    )
    options = smoothing, rejects and f"{rejects}/test"
    run_stage(
        run_classification,
        [*model_dirs, test_path],
        [result_path],
        model_path,
        test_path,
        result_path,
        *options,
    )
    return run_evaluation(spark, result_path)
