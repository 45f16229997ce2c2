"""Tests for saving and loading models. All texts and URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import get_scratch_folder
from marketlens.llm.language_id import LanguageIdentifier
from marketlens.llm.language_model import PitmanYorModel
from marketlens.llm.quality import QualityClassifier
from marketlens.llm.saved_models import load_model, save_model
from marketlens.llm.url_filter import UrlClassifier
from tests.llm.corpus import index_by_id, documents, random_text

ALPHABETS = ["abc", "cde"]
FIT_FUNCTIONS = {
    "language": LanguageIdentifier.fit,
    "quality": lambda df: QualityClassifier.fit(df, df),
    "urls": lambda df: UrlClassifier.fit(df, n_trees=2, depth=1),
    "bigrams": lambda df: PitmanYorModel.fit(df, burn_in=0, n_samples=2),
}


def make_examples(spark, ids: range):
    """Build examples whose alphabet, host and labels all differ between odd and even IDs."""
    docs = documents(
        spark,
        [(i, random_text(30, i, ALPHABETS[i % 2]), ALPHABETS[i % 2]) for i in ids],
    )
    return docs.withColumns(
        {
            "quality": F.col("doc_id") % 2,
            "url": F.format_string("http://site.%s/%d", "lang", "doc_id"),
            "verdict": F.when(F.col("doc_id") % 2 == 1, "allow").otherwise("block"),
        }
    )


def apply_model(model, df):
    return model.score(df) if isinstance(model, PitmanYorModel) else model.transform(df)


@pytest.mark.parametrize("n_rows", [40, 0])
@pytest.mark.parametrize("name", FIT_FUNCTIONS)
def test_loaded_model_matches_original_without_reading_scratch_files(
    spark, tmp_path, name, n_rows
):
    model = FIT_FUNCTIONS[name](make_examples(spark, range(n_rows)))
    model_dir = f"{tmp_path}/model"
    save_model(spark, model, model_dir)
    held_out = make_examples(spark, range(100, 110))
    loaded_predictions = apply_model(load_model(spark, model_dir), held_out)
    assert index_by_id(loaded_predictions) == index_by_id(apply_model(model, held_out))
    assert not any(
        get_scratch_folder(spark).removeprefix("file:") in path
        for path in loaded_predictions.inputFiles()
    )


def test_save_rejects_non_empty_directory_and_load_rejects_incomplete_model(
    spark, tmp_path
):
    (tmp_path / "frequencies").mkdir()
    with pytest.raises(FileExistsError):
        save_model(
            spark, LanguageIdentifier.fit(make_examples(spark, range(2))), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["frequencies"]
    with pytest.raises(FileNotFoundError, match="half-written"):
        load_model(spark, str(tmp_path))
