"""Tests for saving and serving classifiers."""

import shutil

import numpy as np
import pytest
from postlens.errors import InputError
from postlens.jobs.serving import SavedModel, train_and_save
from postlens.operators.recipes import LOWERCASE, NO_REPOSTS
from tests.support import rows


def predict_with_saved_model(corpus, model_dir):
    return SavedModel.load(corpus.spark, str(model_dir)).predict(
        corpus.test.select("row_id", "post_text")
    )


def test_rejects_unknown_classifier(corpus, tmp_path):
    with pytest.raises(InputError, match="no classifier 'oracle'"):
        train_and_save(corpus, str(tmp_path), classifier="oracle")
